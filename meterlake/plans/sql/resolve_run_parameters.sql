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
), judged AS (
    SELECT *, job_name = 'ingest' AND run_mode = 'daily' AS daily_ingest,
           CASE WHEN daily_ingest THEN 'ok'
                WHEN job_name = 'ingest' AND run_mode <> 'batch' THEN 'bad_mode'
                WHEN job_name <> 'ingest' AND write_mode NOT IN ('append', 'overwrite') THEN 'bad_mode'
                WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_date'
                WHEN years IS NULL THEN 'bad_offset'
                WHEN start_day > end_day THEN 'reversed'
                ELSE 'ok' END AS status
    FROM runs
)
SELECT run_id, job_name, status,
       CASE WHEN daily_ingest THEN run_date - 731
            WHEN status = 'ok' THEN (start_day - years)::DATE END AS first_day,
       CASE WHEN daily_ingest THEN first_day
            WHEN job_name = 'ingest' THEN first_day + (end_day - start_day)::INTEGER
            WHEN status = 'ok' THEN (end_day - years)::DATE END AS last_day
FROM judged
