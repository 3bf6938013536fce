-- uses: typed_rows
returns AS (
    SELECT *,
        CAST(coalesce(list_sum([*COLUMNS('^att_')]), 0) AS BIGINT) AS attendances,
        CAST(coalesce(list_sum([*COLUMNS('^over4h_')]), 0) AS BIGINT) AS breaches,
        CAST(coalesce(list_sum([*COLUMNS('^adm_')]), 0) AS BIGINT) AS admissions
    FROM typed_rows
    WHERE NOT is_total AND org_code IS NOT NULL AND month_start IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY file_name, org_code)
),
return_months AS (
    SELECT month_start, lead(month_start) OVER (ORDER BY month_start) AS next_month
    FROM (SELECT DISTINCT month_start FROM returns)
)
