WITH delivered AS (
    SELECT source_date, count(*) AS n, count(DISTINCT source_file) AS files FROM trips GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(source_date), max(source_date), INTERVAL 1 DAY))::DATE AS source_date FROM trips
), rated AS (
    SELECT source_date, coalesce(n, 0) AS row_count, coalesce(files, 0) AS file_count,
           median(n::DOUBLE) OVER (ORDER BY source_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline
    FROM days LEFT JOIN delivered USING (source_date)
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'absent' WHEN baseline IS NULL THEN 'unknown'
            WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high'
            ELSE 'normal' END AS status
FROM rated
