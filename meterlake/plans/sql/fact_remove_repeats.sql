SELECT unnest(delivery), * EXCLUDE (delivery)
FROM (
    SELECT min({'source_date': source_date, 'source_file': source_file}) AS delivery,
           * EXCLUDE (source_date, source_file), count(*) AS copies
    FROM trips
    GROUP BY ALL
)
