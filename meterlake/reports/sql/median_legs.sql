SELECT pulocationid, dolocationid, list_sort(list(duration))[(count(*) + 1) // 2] AS direct_seconds
FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS duration FROM trips)
WHERE pulocationid <> dolocationid AND duration BETWEEN 1 AND 10800
GROUP BY ALL
