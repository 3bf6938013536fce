-- uses: monthly
SELECT row_id, file_name, org_code,
    coalesce(fault, IF(row_id > min(row_id) OVER (PARTITION BY file_name, code_key, fault), 'repeated_code', NULL))
        AS reason
FROM (
    SELECT *,
        CASE
            WHEN strftime(period_month, '%Y-%m.csv') IS DISTINCT FROM file_name THEN 'wrong_period'
            WHEN org_code IS NULL THEN 'null_code'
            WHEN org_name IS NULL THEN 'null_name'
            WHEN too_long THEN 'too_long'
        END AS fault
    FROM monthly WHERE NOT is_total
)
QUALIFY reason IS NOT NULL
