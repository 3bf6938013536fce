-- uses: monthly
WITH held AS (
    SELECT file_name, candidate, value, count(*) AS copies, dense_rank() OVER (ORDER BY file_name) AS file_no
    FROM (
        SELECT file_name, unnest(['code', 'name', 'identity']) AS candidate,
            unnest([[org_code], [name_key], [name_key, parent_key]]) AS value
        FROM monthly WHERE NOT is_total
    )
    GROUP BY file_name, candidate, value
),
here AS (SELECT file_no, candidate, value FROM held),
carried AS (SELECT file_no + 1 AS file_no, candidate, value FROM held),
lost AS (SELECT file_no, candidate, count(*) AS n FROM (FROM carried EXCEPT FROM here) GROUP BY ALL),
gained AS (SELECT file_no, candidate, count(*) AS n FROM (FROM here EXCEPT FROM carried) GROUP BY ALL)
SELECT file_name, candidate, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_values,
    count(*) FILTER (copies > 1) AS shared_values,
    IF(file_no > 1, coalesce(lost.n, 0), NULL) AS lost_values,
    IF(file_no > 1, coalesce(gained.n, 0), NULL) AS new_values
FROM held LEFT JOIN lost USING (file_no, candidate) LEFT JOIN gained USING (file_no, candidate)
GROUP BY ALL
