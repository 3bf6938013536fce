FROM dim_date
UNION ALL
SELECT m, CAST(year(m) * 12 + month(m) AS INTEGER), CAST(year(m) AS INTEGER), CAST(month(m) AS INTEGER), monthname(m)
FROM (
    SELECT TRY_CAST(report_month || '-01' AS DATE) AS m
    FROM (SELECT report_month FROM staged_month UNION SELECT report_month FROM revised_returns)
    WHERE regexp_full_match(report_month, '(19|2\d)\d\d-(0[1-9]|1[0-2])')
    EXCEPT SELECT month_start FROM dim_date
)
