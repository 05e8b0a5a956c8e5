WITH routes AS (
    SELECT origin.borough, pulocationid, dolocationid, origin.zone_name AS pickup_zone,
           destination.zone_name AS dropoff_zone, count(*) AS trip_count,
           coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue
    FROM trips
    JOIN zone_lookup origin ON origin.locationid = pulocationid
    JOIN zone_lookup destination ON destination.locationid = dolocationid
    GROUP BY ALL
)
SELECT borough,
       (row_number() OVER (PARTITION BY borough ORDER BY trip_count DESC, pulocationid, dolocationid))::INTEGER AS position,
       pulocationid, dolocationid, pickup_zone, dropoff_zone, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY borough) AS share, revenue
FROM routes
QUALIFY position <= 10
