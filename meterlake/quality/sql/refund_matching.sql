SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount) AS amount,
       count(*) FILTER (total_amount < 0) AS refund_count, count(*) FILTER (total_amount > 0) AS charge_count,
       greatest(refund_count - charge_count, 0) AS unmatched_refunds,
       (min(source_date) FILTER (total_amount < 0) - min(source_date) FILTER (total_amount > 0))::INTEGER AS days_to_refund
FROM trips
WHERE isfinite(total_amount)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING refund_count > 0
