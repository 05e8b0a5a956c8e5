SELECT pulocationid, dolocationid, count(*) AS trip_count
FROM trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
