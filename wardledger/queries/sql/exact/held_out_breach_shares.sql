-- uses: returns
SELECT org_code, month_start, least(breaches / attendances, 1) AS breach_share
FROM returns WHERE attendances > 0 QUALIFY dense_rank() OVER (ORDER BY month_start DESC) <= 3
