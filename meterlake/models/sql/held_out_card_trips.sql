SELECT vendorid, tpep_pickup_datetime, pulocationid, trip_distance, 5 * tip_amount >= fare_amount AS generous
FROM trips
WHERE source_date >= DATE '2024-03-01' AND payment_type = 1 AND trip_distance BETWEEN 0 AND 100
  AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0
