-- uses: returns
SELECT m.next_month AS month_start, a.parent_org, count(*) AS expected, count(b.org_code) AS reported,
    count(*) FILTER (b.counts = 18) AS complete, reported / expected AS coverage
FROM returns a
JOIN return_months m ON m.month_start = a.month_start AND m.next_month IS NOT NULL
LEFT JOIN (
    SELECT org_code, month_start, list_count([*COLUMNS('^(att_|over4h_|wait_|adm_|direct_)')]) AS counts FROM returns
) b ON b.org_code = a.org_code AND b.month_start = m.next_month
GROUP BY m.next_month, a.parent_org
