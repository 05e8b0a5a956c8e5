SELECT borough, floor(least(trip_distance, 20))::INTEGER AS mile_band, count(*) AS trip_count,
       count(*) FILTER (tip_amount > 0) AS tipped_count, avg(tip_amount) AS mean_tip,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM trips LEFT JOIN zone_lookup ON locationid = pulocationid
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0 AND trip_distance >= 0
  AND isfinite(fare_amount) AND isfinite(tip_amount) AND isfinite(trip_distance)
GROUP BY ALL
