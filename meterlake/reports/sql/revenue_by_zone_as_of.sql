WITH dated AS (
    SELECT *, (SELECT revision_id FROM zone_revisions
               WHERE locationid = pulocationid AND revised_at <= tpep_pickup_datetime
               ORDER BY revised_at DESC, revision_id DESC LIMIT 1) AS in_force
    FROM trips
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       CASE WHEN in_force IS NULL THEN z.borough ELSE r.borough END AS borough,
       CASE WHEN in_force IS NULL THEN z.service_zone ELSE r.service_zone END AS service_zone,
       count(*) AS trip_count,
       coalesce(round(sum(TRY_CAST(total_amount AS DECIMAL(38, 6))), 2), 0)::DOUBLE AS revenue
FROM dated
LEFT JOIN zone_revisions r ON r.revision_id = in_force
LEFT JOIN zone_lookup z ON z.locationid = pulocationid
GROUP BY 1, 2, 3
