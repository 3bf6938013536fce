-- uses: inbox_verdicts
starting_dimension AS (FROM dim_provider WHERE false),
offered AS (
    SELECT report_month AS turn, TRY_CAST(report_month || '-01' AS DATE) AS month_start, org_code, parent_org, org_name
    FROM staged_inbox
    WHERE report_month IN (
        SELECT report_month FROM staged_inbox
        GROUP BY ALL
        HAVING count(org_name) = count(*) AND count(DISTINCT lower(rtrim(org_code, ' '))) = count(*)
    )
)
