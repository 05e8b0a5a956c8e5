WITH states AS (
    SELECT locationid, borough, zone_name, service_zone, NULL::TIMESTAMP AS valid_from FROM zone_lookup
    UNION ALL
    (SELECT locationid, borough, zone_name, service_zone, revised_at FROM zone_revisions
     QUALIFY revision_id = max(revision_id) OVER (PARTITION BY locationid, revised_at))
), versions AS (
    SELECT * FROM states
    QUALIFY [borough, zone_name, service_zone] IS DISTINCT FROM
            lag([borough, zone_name, service_zone]) OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
)
SELECT locationid, (row_number() OVER in_time)::INTEGER AS version_no, borough, zone_name, service_zone,
       valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
