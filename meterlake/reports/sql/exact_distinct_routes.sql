SELECT CASE grouping(month, source_date) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       coalesce(source_date, month) AS period_start, count(*) AS row_count,
       count(DISTINCT pulocationid || '>' || dolocationid) AS routes,
       count(DISTINCT pulocationid || '@' || date_trunc('minute', tpep_pickup_datetime)) AS zone_minutes
FROM (SELECT *, date_trunc('month', source_date)::DATE AS month FROM trips)
GROUP BY ROLLUP (month, source_date)
ORDER BY grain, period_start
