sound_dimension AS (
    SELECT count(*) = count(DISTINCT lower(rtrim(org_code, ' '))) FROM dim_provider WHERE is_current
),
mergeable_staging AS (
    SELECT *, TRY_CAST(report_month || '-01' AS DATE) AS month_start
    FROM staged_month s
    WHERE (FROM sound_dimension)
        AND regexp_full_match(report_month, '(19|2\d)\d\d-(0[1-9]|1[0-2])')
        AND NOT EXISTS (FROM dim_date d WHERE d.month_start > TRY_CAST(s.report_month || '-01' AS DATE))
        AND (
            SELECT count(DISTINCT [report_month]) = 1 AND count(org_name) = count(*)
                AND count(DISTINCT lower(rtrim(org_code, ' '))) = count(*)
            FROM staged_month
        )
)
