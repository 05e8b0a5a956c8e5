SELECT *,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
            WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration'
            WHEN (pulocationid IN (SELECT locationid FROM zone_lookup)
                  AND dolocationid IN (SELECT locationid FROM zone_lookup)) IS NOT TRUE THEN 'unknown_zone'
            WHEN (payment_type BETWEEN 1 AND 6) IS NOT TRUE THEN 'unknown_payment'
            WHEN (ratecodeid >= 1 AND ratecodeid < 7) IS NOT TRUE THEN 'unknown_rate'
            WHEN isfinite(total_amount) IS NOT TRUE THEN 'missing_amount'
       END AS reject_reason
FROM trips
