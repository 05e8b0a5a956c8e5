WITH given AS (
    SELECT run_id, job_name, run_date, run_state,
           coalesce(nullif(run_mode, ''), 'daily') AS run_mode,
           coalesce(nullif(write_mode, ''), 'append') AS write_mode,
           coalesce(nullif(year_offset, ''), '2') AS offset_text,
           CASE WHEN job_name <> 'ingest' THEN (run_date - 1)::VARCHAR END AS default_date,
           coalesce(nullif(start_date, ''), default_date) AS start_text,
           coalesce(nullif(end_date, ''), default_date) AS end_text
    FROM load_runs
), runs AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(start_text AS DATE) END AS start_day,
           CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(end_text AS DATE) END AS end_day,
           CASE WHEN regexp_full_match(offset_text, '\d\d?') THEN to_years(offset_text::INTEGER) END AS years
    FROM given
), steps AS (
    SELECT *, unnest(range(end_day - start_day + 1))::INTEGER AS step
    FROM runs
    WHERE job_name = 'ingest' AND run_mode = 'batch' AND start_day <= end_day AND years IS NOT NULL
), days AS (
    SELECT run_id, start_day + step AS load_date, (start_day - years)::DATE + step AS source_date FROM steps
)
SELECT *, (SELECT count(*) FROM trips WHERE trips.source_date = days.source_date) AS row_count
FROM days
