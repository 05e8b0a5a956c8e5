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
), loads AS (
    SELECT * FROM runs
    WHERE job_name = 'facts' AND run_state = 'success' AND start_day <= end_day
      AND years IS NOT NULL AND write_mode IN ('append', 'overwrite')
), surviving AS (
    SELECT * FROM loads
    WHERE NOT EXISTS (FROM loads later WHERE later.write_mode = 'overwrite' AND later.run_id > loads.run_id)
)
SELECT source_date, count(run_id) AS copies, source_rows, copies * source_rows AS expected_rows,
       max(run_id) AS last_run_id,
       CASE copies WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'duplicated' END AS state
FROM (SELECT source_date, count(*) AS source_rows FROM trips GROUP BY ALL)
LEFT JOIN surviving ON source_date BETWEEN start_day - years AND end_day - years
GROUP BY source_date, source_rows
