WITH amounts AS (
    SELECT source_date, vendorid, total_amount,
           [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
            -improvement_surcharge, -congestion_surcharge, -airport_fee] AS terms
    FROM trips
), gaps AS (
    SELECT source_date, vendorid,
           CASE WHEN total_amount IS NOT NULL AND list_max([abs(term) FOR term IN terms]) < 1e9
                THEN list_sum([round(TRY_CAST(term AS DECIMAL(18, 6)), 2) * 100 FOR term IN terms]) END AS gap
    FROM amounts
)
SELECT source_date, vendorid, count(*) AS row_count, count(*) - count(gap) AS unchecked,
       count(*) FILTER (gap = 0) AS balanced, count(*) FILTER (gap > 0) AS overbilled,
       count(*) FILTER (gap < 0) AS underbilled, coalesce(sum(gap), 0)::BIGINT AS net_gap_cents
FROM gaps
GROUP BY ALL
