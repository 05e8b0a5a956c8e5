SELECT CASE grouping(pickup_year, pickup_month, pickup_day)
            WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       pickup_year, pickup_month, pickup_day, count(*) AS trip_count,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue
FROM (SELECT year(tpep_pickup_datetime)::INTEGER AS pickup_year, month(tpep_pickup_datetime)::INTEGER AS pickup_month,
             day(tpep_pickup_datetime)::INTEGER AS pickup_day, total_amount FROM trips)
GROUP BY ROLLUP (pickup_year, pickup_month, pickup_day)
HAVING trip_count > 0
