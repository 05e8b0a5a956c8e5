WITH fares AS (
    SELECT pulocationid, dolocationid, tpep_pickup_datetime,
           (round(TRY_CAST(fare_amount AS DECIMAL(18, 6)), 2) * 100)::BIGINT AS fare_cents
    FROM trips
    WHERE fare_amount > 0 AND fare_amount < 1e9
), quartiles AS (
    SELECT pulocationid, dolocationid,
           list_sort(list(fare_cents))[ceil(count(*) / 4)::BIGINT] AS q1_cents,
           list_sort(list(fare_cents))[ceil(count(*) * 3 / 4)::BIGINT] AS q3_cents
    FROM fares
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT *, CASE WHEN fare_cents < q1_cents THEN 'low' ELSE 'high' END AS side
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * greatest(q3_cents - q1_cents, 100)
