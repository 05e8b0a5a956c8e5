WITH waits AS (
    SELECT a.dolocationid, hour(a.tpep_dropoff_datetime)::INTEGER AS dropoff_hour,
           (epoch_us(p.tpep_pickup_datetime) - epoch_us(a.tpep_dropoff_datetime)) / 1e6 AS wait
    FROM trips a
    ASOF LEFT JOIN trips p ON p.pulocationid = a.dolocationid AND a.tpep_dropoff_datetime < p.tpep_pickup_datetime
    WHERE a.dolocationid IS NOT NULL AND a.tpep_dropoff_datetime IS NOT NULL
)
SELECT dolocationid, dropoff_hour, count(*) AS arrivals, count(*) FILTER (wait <= 3600) AS served,
       avg(wait) FILTER (wait <= 3600) AS mean_wait_seconds, max(wait) FILTER (wait <= 3600) AS max_wait_seconds
FROM waits
GROUP BY ALL
