-- uses: returns
SELECT org_code, CAST(count(*) AS INTEGER) AS return_count, avg(attendances) AS mean_attendances,
    (count(*) * sum(month_no * attendances) - sum(month_no) * sum(attendances))
        / (count(*) * sum(month_no * month_no) - sum(month_no) * sum(month_no)) AS monthly_slope,
    mean_attendances + monthly_slope * (max(month_no) + 1 - avg(month_no)) AS next_attendances
FROM (SELECT *, year(month_start) * 12 + month(month_start) AS month_no FROM returns)
GROUP BY org_code
HAVING count(*) >= 6
