-- uses: monthly
loadable_files AS (
    SELECT file_name, month_start
    FROM monthly
    GROUP BY ALL
    HAVING count(*) FILTER (is_total) = 1
        AND count(DISTINCT [period]) FILTER (NOT is_total) = 1
        AND bool_or(period_month = month_start)
        AND NOT bool_or(NOT is_total AND (too_long OR org_name IS NULL))
        AND count(DISTINCT code_key) FILTER (NOT is_total) = count(*) - 1
),
loadable_rows AS (FROM monthly WHERE NOT is_total AND file_name IN (SELECT file_name FROM loadable_files))
