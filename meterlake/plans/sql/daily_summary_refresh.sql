WITH latest AS (
    SELECT * FROM trip_resends
    QUALIFY published_at = max(published_at) OVER (PARTITION BY source_date, source_file)
), current_rows AS (
    SELECT *, NULL::TIMESTAMP AS published_at FROM trips ANTI JOIN latest USING (source_date, source_file)
    UNION ALL BY NAME
    SELECT * FROM latest
)
SELECT tpep_pickup_datetime::DATE AS pickup_day, pulocationid, count(*) AS trip_count,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue,
       max(total_amount) FILTER (isfinite(total_amount)) AS max_total
FROM current_rows
GROUP BY ALL
