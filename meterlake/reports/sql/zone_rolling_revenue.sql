WITH daily AS (
    SELECT locationid, pickup_day, count(source_date) AS trip_count,
           coalesce(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 0) AS amount
    FROM (SELECT locationid, DATE '2024-01-01' + unnest(range(91))::INTEGER AS pickup_day FROM zone_lookup)
    LEFT JOIN trips ON pulocationid = locationid AND tpep_pickup_datetime::DATE = pickup_day
    GROUP BY ALL
)
SELECT locationid, pickup_day, trip_count, round(amount, 2)::DOUBLE AS revenue,
       round(sum(amount) OVER last_week, 2)::DOUBLE AS revenue_7d,
       round(sum(amount) OVER this_month, 2)::DOUBLE AS revenue_month_to_date
FROM daily
WINDOW last_week AS (PARTITION BY locationid ORDER BY pickup_day ROWS 6 PRECEDING),
       this_month AS (PARTITION BY locationid, month(pickup_day) ORDER BY pickup_day)
