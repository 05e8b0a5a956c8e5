SELECT ratecodeid, count(*) AS row_count, TRY_CAST(trunc(ratecodeid) AS INTEGER) AS whole_code
FROM trips
GROUP BY ratecodeid
