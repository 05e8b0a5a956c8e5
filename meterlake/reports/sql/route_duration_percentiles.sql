WITH timed AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration,
           isfinite(trip_distance) AND trip_distance > 0 AS measured
    FROM trips
)
SELECT pulocationid, dolocationid, count(*) AS trip_count, quantile_cont(duration, 0.5) AS p50_seconds,
       quantile_cont(duration, 0.9) AS p90_seconds, quantile_cont(duration, 0.99) AS p99_seconds,
       sum(trip_distance) FILTER (measured) / sum(duration / 3600) FILTER (measured) AS mean_mph
FROM timed
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND duration > 0
GROUP BY ALL
