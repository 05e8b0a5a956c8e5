SELECT pulocationid, dolocationid, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_trips * 500 >= total_trips
