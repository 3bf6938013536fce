-- uses: returns
SELECT a.org_code, a.month_start, a.attendances, CAST(count(*) AS INTEGER) AS months_reported,
    CAST(sum(b.attendances) AS BIGINT) AS year_attendances, CAST(sum(b.breaches) AS BIGINT) AS year_breaches,
    1 - sum(b.breaches) / nullif(sum(b.attendances), 0) AS year_performance
FROM returns a
JOIN returns b ON b.org_code = a.org_code AND date_diff('month', b.month_start, a.month_start) BETWEEN 0 AND 11
GROUP BY ALL
