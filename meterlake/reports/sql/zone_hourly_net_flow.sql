WITH events AS (
    SELECT pulocationid AS locationid, tpep_pickup_datetime AS moment, -1 AS step FROM trips
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime, 1 FROM trips
), hourly AS (
    SELECT locationid, date_trunc('hour', moment) AS hour_start, count(*) FILTER (step < 0) AS departures,
           count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow
    FROM events
    WHERE locationid IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM hourly
