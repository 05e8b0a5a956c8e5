WITH newest AS (
    SELECT locationid, borough, zone_name, service_zone FROM zone_revisions
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY revised_at DESC, revision_id DESC) = 1
), merged AS (
    SELECT * FROM newest UNION ALL SELECT * FROM zone_lookup ANTI JOIN newest USING (locationid)
)
SELECT merged.*,
       CASE WHEN z.locationid IS NULL THEN 'inserted'
            WHEN z.borough IS DISTINCT FROM merged.borough
              OR z.zone_name IS DISTINCT FROM merged.zone_name
              OR z.service_zone IS DISTINCT FROM merged.service_zone THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged LEFT JOIN zone_lookup z ON z.locationid = merged.locationid
