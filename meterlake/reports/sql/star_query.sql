SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       CASE WHEN payment_type > 0 THEN
           ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'][payment_type]
       END AS paymenttype,
       CASE WHEN ratecodeid >= 1 THEN
           ['Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare', 'Group ride']
           [TRY_CAST(trunc(ratecodeid) AS INTEGER)]
       END AS ratedescription,
       CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
            THEN hour(tpep_pickup_datetime)::INTEGER END AS pickup_hour,
       CASE WHEN tpep_dropoff_datetime >= TIMESTAMP '2024-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2024-04-01'
            THEN hour(tpep_dropoff_datetime)::INTEGER END AS dropoff_hour,
       count(*) AS trip_count,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue
FROM trips
LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup destination ON destination.locationid = dolocationid
GROUP BY ALL
