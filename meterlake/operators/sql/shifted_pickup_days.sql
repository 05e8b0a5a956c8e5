SELECT pickup_day, count(*) AS row_count, (pickup_day - INTERVAL 2 YEAR)::DATE AS shifted_day
FROM (SELECT tpep_pickup_datetime::DATE AS pickup_day FROM trips)
GROUP BY pickup_day
