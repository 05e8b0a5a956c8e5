WITH spans AS (
    SELECT pulocationid, tpep_pickup_datetime AS peak_start,
           count(*) OVER (PARTITION BY pulocationid ORDER BY epoch_us(tpep_pickup_datetime)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS peak_trips,
           count(*) OVER (PARTITION BY pulocationid) AS trip_count
    FROM trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY peak_trips DESC, peak_start) = 1
