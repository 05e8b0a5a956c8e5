WITH listed AS (
    SELECT *,
           CASE WHEN regexp_full_match(file_path, 'year=[1-9]\d{3}/month=[1-9]\d?/day=[1-9]\d?/[^/]+')
                THEN try_strptime(regexp_extract(file_path, '^[^/]*/[^/]*/[^/]*'), 'year=%Y/month=%m/day=%d')::DATE
           END AS source_date,
           split_part(file_path, '/', 4) AS name
    FROM upstream_files
), days AS (
    SELECT DATE '2026-01-01' + n::INTEGER AS load_date, DATE '2024-01-01' + n::INTEGER AS source_date
    FROM range(90) AS steps(n)
)
SELECT load_date, days.source_date, count(DISTINCT load_date) AS days_processed,
       count(body) AS files_copied, count(file_path) - count(body) AS files_failed,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS bytes_copied
FROM days LEFT JOIN listed ON listed.source_date = days.source_date AND ends_with(name, '.parquet')
GROUP BY GROUPING SETS ((load_date, days.source_date), ())
