SELECT locationid, hour_start, count(source_date) AS actual_trips
FROM (SELECT *, TIMESTAMP '2024-03-25' + to_hours(unnest(range(168))) AS hour_start FROM zone_lookup)
LEFT JOIN trips ON pulocationid = locationid AND date_trunc('hour', tpep_pickup_datetime) = hour_start
GROUP BY ALL
