-- uses: returns
WITH centred AS (
    SELECT org_code, month_start, attendances, median_attendances
    FROM returns
    JOIN (SELECT org_code, median(attendances) AS median_attendances FROM returns GROUP BY ALL HAVING count(*) >= 6)
        USING (org_code)
)
FROM centred
JOIN (SELECT org_code, median(abs(attendances - median_attendances)) AS median_deviation FROM centred GROUP BY ALL)
    USING (org_code)
WHERE abs(attendances - median_attendances) > 5 * median_deviation
