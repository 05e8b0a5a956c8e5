WITH keys(role, key_value, found, source_date) AS (
    SELECT 'pickup_zone', pulocationid, pulocationid IN (SELECT locationid FROM zone_lookup), source_date FROM trips
    UNION ALL
    SELECT 'dropoff_zone', dolocationid, dolocationid IN (SELECT locationid FROM zone_lookup), source_date FROM trips
    UNION ALL
    SELECT 'payment', payment_type, payment_type BETWEEN 1 AND 6, source_date FROM trips
    UNION ALL
    SELECT 'rate', TRY_CAST(trunc(ratecodeid) AS INTEGER), ratecodeid >= 1 AND ratecodeid < 7, source_date FROM trips
    UNION ALL
    SELECT 'pickup_time', strftime(tpep_pickup_datetime, '%Y%m%d%H%M')::BIGINT AS minute_key,
           minute_key BETWEEN 202401010000 AND 202403312359, source_date FROM trips
    UNION ALL
    SELECT 'dropoff_time', strftime(tpep_dropoff_datetime, '%Y%m%d%H%M')::BIGINT AS minute_key,
           minute_key BETWEEN 202401010000 AND 202403312359, source_date FROM trips
)
SELECT role, key_value, count(*) AS row_count, min(source_date) AS first_seen, max(source_date) AS last_seen
FROM keys
WHERE found IS NOT TRUE
GROUP BY ALL
