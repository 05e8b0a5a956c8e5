WITH events AS (
    SELECT unnest([1, -1]) AS step, unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment
    FROM trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS under_way FROM events GROUP BY moment
), per_minute AS (
    SELECT date_trunc('minute', moment) AS opening, count(*) FILTER (step > 0) AS ups, count(*) FILTER (step < 0) AS downs
    FROM events
    GROUP BY ALL
)
SELECT strftime(minutes.opening, '%Y%m%d%H%M')::BIGINT AS timeid, coalesce(under_way, 0)::BIGINT AS in_progress,
       coalesce(ups, 0) AS started, coalesce(downs, 0) AS ended
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MINUTE) AS minutes(opening)
ASOF LEFT JOIN levels ON minutes.opening >= moment
LEFT JOIN per_minute ON per_minute.opening = minutes.opening
