WITH latest AS (
    SELECT * FROM trip_resends
    QUALIFY published_at = max(published_at) OVER (PARTITION BY source_date, source_file)
), sides AS (
    SELECT 'new' AS side, * EXCLUDE (published_at) FROM latest
    UNION ALL
    SELECT 'old', * FROM trips SEMI JOIN latest USING (source_date, source_file)
    UNION ALL
    SELECT 'kept', * FROM (SELECT * FROM trips INTERSECT ALL SELECT * EXCLUDE (published_at) FROM latest)
)
SELECT source_date, source_file,
       count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
       count(*) FILTER (side = 'kept') AS kept_rows,
       new_rows - kept_rows AS added_rows, old_rows - kept_rows AS removed_rows,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))) FILTER (side = 'old'), 2), 0)::DOUBLE AS old_revenue,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))) FILTER (side = 'new'), 2), 0)::DOUBLE AS new_revenue
FROM sides
GROUP BY source_date, source_file
