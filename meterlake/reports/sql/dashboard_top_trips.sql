SELECT (row_number() OVER (ORDER BY total_amount DESC, tpep_pickup_datetime, tpep_dropoff_datetime,
                                    pulocationid, dolocationid))::INTEGER AS position,
       total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone
FROM trips
LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup destination ON destination.locationid = dolocationid
WHERE isfinite(total_amount)
QUALIFY position <= 5000
