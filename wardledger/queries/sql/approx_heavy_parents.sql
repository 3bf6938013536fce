-- uses: monthly
SELECT folded_parent AS parent_key, count(*) AS row_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM monthly
WHERE NOT is_total AND parent_org IS NOT NULL
GROUP BY folded_parent
QUALIFY row_estimate * 100 >= total_rows
