-- uses: returns, revisions
SELECT month_start,
    CAST(sum(r.attendances) AS BIGINT) AS first_attendances, CAST(sum(r.breaches) AS BIGINT) AS first_breaches,
    CAST(sum(IF(revision_id IS NULL, r.attendances, w.attendances)) AS BIGINT) AS final_attendances,
    CAST(sum(IF(revision_id IS NULL, r.breaches, w.breaches)) AS BIGINT) AS final_breaches,
    count(revision_id) FILTER (row_id IS NOT NULL) AS replaced_rows,
    count(revision_id) FILTER (row_id IS NULL) AS added_rows
FROM returns r FULL JOIN winners w USING (month_start, org_code)
GROUP BY month_start
HAVING count(row_id) > 0
