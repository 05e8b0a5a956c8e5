WITH RECURSIVE flows AS (
    SELECT pulocationid, dolocationid, count(*) AS n FROM trips WHERE pulocationid <> dolocationid GROUP BY ALL
), links AS (
    SELECT pulocationid AS locationid, dolocationid AS main_destination FROM flows
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY n DESC, dolocationid) = 1
), neighbours(here, there) AS (
    SELECT * FROM links UNION SELECT main_destination, locationid FROM links
), reached(locationid, member) AS (
    SELECT id, id FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS id FROM flows)
    UNION
    SELECT locationid, there FROM reached JOIN neighbours ON here = member
)
SELECT locationid, main_destination, min(member) AS district_id, count(*) AS district_zones
FROM reached LEFT JOIN links USING (locationid)
GROUP BY ALL
