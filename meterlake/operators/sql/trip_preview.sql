SELECT * FROM trips ORDER BY ALL NULLS LAST LIMIT 100
