WITH weekly AS (
    SELECT pulocationid, date_trunc('week', tpep_pickup_datetime)::DATE AS week_start, count(*) AS trip_count
    FROM trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT w.pulocationid, w.week_start, isoyear(w.week_start)::INTEGER AS iso_year, week(w.week_start)::INTEGER AS iso_week,
       w.trip_count, coalesce(p.trip_count, 0) AS previous_count, (w.trip_count - p.trip_count) / p.trip_count AS growth,
       (rank() OVER (PARTITION BY w.week_start ORDER BY w.trip_count DESC))::INTEGER AS week_rank
FROM weekly w LEFT JOIN weekly p ON p.pulocationid = w.pulocationid AND p.week_start = w.week_start - 7
