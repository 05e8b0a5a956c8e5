WITH latest AS (
    SELECT * FROM trip_resends
    QUALIFY published_at = max(published_at) OVER (PARTITION BY source_date, source_file)
), current_rows AS (
    SELECT *, NULL::TIMESTAMP AS published_at FROM trips ANTI JOIN latest USING (source_date, source_file)
    UNION ALL BY NAME
    SELECT * FROM latest
)
SELECT * FROM current_rows
