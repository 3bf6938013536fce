batch_faults AS (
    SELECT batch_id, count(*) AS row_count, count(DISTINCT [report_month]) AS month_values,
        count(DISTINCT [code_key]) FILTER (copies > 1) AS repeated_codes,
        count(*) FILTER (
            org_code IS NULL OR org_name IS NULL
            OR length(org_code) > 50 OR length(org_name) > 255 OR length(parent_org) > 255
        ) AS bad_rows,
        max(report_month) AS label,
        CASE
            WHEN month_values <> 1 THEN 'month_values'
            WHEN regexp_full_match(label, '(19|2\d)\d\d-(0[1-9]|1[0-2])') IS NOT TRUE THEN 'bad_month'
            WHEN repeated_codes > 0 THEN 'repeated_codes'
            WHEN bad_rows > 0 THEN 'bad_rows'
        END AS fault
    FROM (
        SELECT *, lower(rtrim(org_code, ' ')) AS code_key, count(*) OVER (PARTITION BY batch_id, code_key) AS copies
        FROM staged_batches
    )
    GROUP BY batch_id
),
batch_verdicts AS (
    SELECT *,
        coalesce(fault, IF(EXISTS (
            FROM batch_faults e WHERE e.fault IS NULL AND e.batch_id < b.batch_id AND e.label > b.label
        ), 'older_month', 'ok')) AS verdict
    FROM batch_faults b
)
