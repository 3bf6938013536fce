-- uses: monthly
SELECT [['year_parent', 'year', 'parent', 'all'][grouping(file_year, folded_parent) + 1],
    file_year, folded_parent] AS grouped_by, count(*), count(DISTINCT org_code)
FROM (SELECT *, file_name[:4] AS file_year FROM monthly)
WHERE NOT is_total AND org_code IS NOT NULL AND month_start IS NOT NULL
GROUP BY CUBE (file_year, folded_parent)
