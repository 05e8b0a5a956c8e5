SELECT grouping(borough, payment_type, ratecodeid)::INTEGER AS rolled_up, borough, payment_type, ratecodeid,
       count(*) AS trip_count,
       count(DISTINCT pulocationid || '>' || dolocationid) AS route_count,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue
FROM (SELECT * REPLACE (TRY_CAST(trunc(ratecodeid) AS INTEGER) AS ratecodeid) FROM trips)
LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY CUBE (borough, payment_type, ratecodeid)
HAVING trip_count > 0
