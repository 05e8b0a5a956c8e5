WITH lines AS (
    SELECT file_name, line_no,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM churn_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], '-?\d+') THEN TRY_CAST(fields[1] AS BIGINT) END AS customer_ref,
           fields[2] AS surname,
           CASE WHEN regexp_full_match(fields[3], '-?\d+') THEN TRY_CAST(fields[3] AS INTEGER) END AS credit_score,
           fields[4] AS home_region,
           CASE WHEN regexp_full_match(fields[5], '-?\d+') THEN TRY_CAST(fields[5] AS INTEGER) END AS age,
           CASE WHEN regexp_full_match(fields[6], '-?\d+') THEN TRY_CAST(fields[6] AS INTEGER) END AS tenure_years,
           CASE WHEN regexp_full_match(fields[7], '-?\d+(\.\d\d?)?') THEN TRY_CAST(fields[7] AS DECIMAL(14,2)) END AS balance,
           CASE WHEN regexp_full_match(fields[8], '-?\d+') THEN TRY_CAST(fields[8] AS INTEGER) END AS product_count,
           CASE WHEN regexp_full_match(fields[9], '(?i)true|false') THEN TRY_CAST(fields[9] AS BOOLEAN) END AS is_active,
           CASE WHEN regexp_full_match(fields[10], '-?\d+(\.\d\d?)?') THEN TRY_CAST(fields[10] AS DECIMAL(14,2)) END AS salary,
           CASE WHEN regexp_full_match(fields[11], '\d{4}-\d\d-\d\d') THEN TRY_CAST(fields[11] AS DATE) END AS joined_on,
           CASE WHEN regexp_full_match(fields[12], '-?\d+') THEN TRY_CAST(fields[12] AS INTEGER) END AS exited
    FROM lines
), judged AS (
    SELECT file_name, line_no,
           CASE WHEN len(fields) <> 12 THEN 'field_count'
                WHEN fields[1] IS NOT NULL AND customer_ref IS NULL THEN 'customer_ref'
                WHEN fields[3] IS NOT NULL AND credit_score IS NULL THEN 'credit_score'
                WHEN fields[5] IS NOT NULL AND age IS NULL THEN 'age'
                WHEN fields[6] IS NOT NULL AND tenure_years IS NULL THEN 'tenure_years'
                WHEN fields[7] IS NOT NULL AND balance IS NULL THEN 'balance'
                WHEN fields[8] IS NOT NULL AND product_count IS NULL THEN 'product_count'
                WHEN fields[9] IS NOT NULL AND is_active IS NULL THEN 'is_active'
                WHEN fields[10] IS NOT NULL AND salary IS NULL THEN 'salary'
                WHEN fields[11] IS NOT NULL AND joined_on IS NULL THEN 'joined_on'
                WHEN fields[12] IS NOT NULL AND exited IS NULL THEN 'exited'
           END AS problem,
           * EXCLUDE (file_name, line_no, fields)
    FROM typed
)
SELECT * FROM judged WHERE problem IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, problem FROM judged WHERE problem IS NOT NULL
