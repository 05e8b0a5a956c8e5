SELECT object_key, octet_length(body) AS size_bytes, sha256(body) AS sha256,
       count(*) OVER (PARTITION BY body) AS copies,
       first_value(object_key) OVER (PARTITION BY body ORDER BY stored_at, object_key) AS original_key
FROM bronze_objects
WHERE octet_length(body) > 0
QUALIFY copies > 1
