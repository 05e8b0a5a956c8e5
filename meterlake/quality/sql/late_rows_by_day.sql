SELECT source_date, count(*) AS row_count,
       count(*) FILTER (delay = 0) AS on_time, count(*) FILTER (delay > 0) AS late,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay IS NULL) AS undated,
       (max(delay) FILTER (delay > 0))::INTEGER AS max_days_late,
       count(DISTINCT delay) FILTER (delay > 0) AS earlier_days_touched
FROM (SELECT source_date, source_date - tpep_pickup_datetime::DATE AS delay FROM trips)
GROUP BY source_date
