-- uses: monthly
SELECT file_name, code_key, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
    min(lowest) AS first_row_id
FROM (SELECT * EXCLUDE (row_id), count(*) AS copies, min(row_id) AS lowest FROM monthly WHERE NOT is_total GROUP BY ALL)
GROUP BY ALL
HAVING row_count > 1
