SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS actual_seconds
FROM trips
WHERE source_date >= DATE '2024-03-01'
  AND actual_seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100
