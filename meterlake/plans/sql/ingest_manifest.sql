WITH listed AS (
    SELECT *,
           CASE WHEN regexp_full_match(file_path, 'year=[1-9]\d{3}/month=[1-9]\d?/day=[1-9]\d?/[^/]+')
                THEN try_strptime(regexp_extract(file_path, '^[^/]*/[^/]*/[^/]*'), 'year=%Y/month=%m/day=%d')::DATE
           END AS source_date,
           split_part(file_path, '/', 4) AS name
    FROM upstream_files
)
SELECT file_path, download_url, size_bytes, source_date,
       CASE WHEN source_date IS NULL THEN 'bad_folder'
            WHEN source_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' THEN 'out_of_range'
            WHEN NOT ends_with(name, '.parquet') THEN 'not_parquet'
            ELSE 'wanted' END AS status,
       CASE WHEN status = 'wanted' THEN strftime(source_date, '%Y/%m/%d/') || name END AS object_key
FROM listed
