SELECT pulocationid, zone_name,
       count(*) FILTER (payment_type = 1) AS credit_card, count(*) FILTER (payment_type = 2) AS cash,
       count(*) FILTER (payment_type = 3) AS no_charge, count(*) FILTER (payment_type = 4) AS dispute,
       count(*) FILTER (payment_type = 5) AS unknown_payment, count(*) FILTER (payment_type = 6) AS voided_trip,
       count(*) FILTER ((payment_type BETWEEN 1 AND 6) IS NOT TRUE) AS unlisted,
       count(*) AS trip_count, credit_card / trip_count AS card_share
FROM trips LEFT JOIN zone_lookup ON locationid = pulocationid
GROUP BY pulocationid, zone_name
