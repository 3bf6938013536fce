-- uses: returns
WITH cut AS (SELECT month_start FROM return_months ORDER BY 1 DESC LIMIT 1 OFFSET 2)
SELECT org_code, month_start, attendances, baseline
FROM returns
JOIN (
    SELECT org_code, arg_max(attendances, month_start) AS baseline
    FROM returns WHERE month_start < (FROM cut) GROUP BY 1 HAVING count(*) >= 12
) USING (org_code)
WHERE month_start >= (FROM cut)
