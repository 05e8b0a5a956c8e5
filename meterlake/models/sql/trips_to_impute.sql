SELECT source_date, tpep_pickup_datetime, pulocationid, dolocationid, fare_amount,
       CASE WHEN ratecodeid >= 1 AND ratecodeid < 7 THEN TRY_CAST(trunc(ratecodeid) AS INTEGER) END AS known_code
FROM trips
WHERE known_code IS NULL OR source_date >= DATE '2024-03-01'
