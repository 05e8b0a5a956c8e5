WITH counted AS (
    SELECT borough, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n
    FROM trips LEFT JOIN zone_lookup ON locationid = pulocationid
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
    GROUP BY ALL
), grid AS (
    SELECT borough, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT borough FROM counted)
)
SELECT grid.borough, isodow(grid.hour_start)::INTEGER AS weekday, hour(grid.hour_start)::INTEGER AS pickup_hour,
       sum(coalesce(n, 0))::BIGINT AS trip_count, trip_count / 13 AS mean_trips,
       max(coalesce(n, 0)) AS max_trips, min(coalesce(n, 0)) AS min_trips
FROM grid LEFT JOIN counted ON counted.borough IS NOT DISTINCT FROM grid.borough AND counted.hour_start = grid.hour_start
GROUP BY 1, 2, 3
