SELECT tpep_pickup_datetime, pulocationid, dolocationid, fare_amount
FROM trips
WHERE source_date >= DATE '2024-03-01' AND fare_amount > 0 AND fare_amount <= 500
