WITH numbers AS (
    SELECT date_trunc('month', source_date)::DATE AS source_month,
           COLUMNS(* EXCLUDE (source_date, source_file, store_and_fwd_flag,
                              tpep_pickup_datetime, tpep_dropoff_datetime))::DOUBLE
    FROM trips
), cells AS (
    SELECT *, CASE WHEN isfinite(number) THEN number END AS good
    FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
)
SELECT source_month, column_name, count(*) AS row_count, count(*) - count(number) AS null_count,
       count(number) - count(good) AS non_finite_count, count(DISTINCT good) AS distinct_count,
       min(good) AS min_value, max(good) AS max_value, avg(good) AS mean_value
FROM cells
GROUP BY ALL
