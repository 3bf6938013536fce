SELECT revision_id, report_month,
    CASE WHEN regexp_full_match(report_month, '(19|2\d)\d\d-(0[1-9]|1[0-2])')
        THEN CAST(report_month || '-01' AS DATE) END AS month_start
FROM revised_returns
