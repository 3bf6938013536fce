-- One uncounted row of nulls per table keeps every rule in the result when a table is empty.
WITH cells AS (
    SELECT 'provider_import' AS table_name, *
    FROM (
        SELECT true AS counts, CAST(COLUMNS(*) AS VARCHAR) FROM provider_import
        UNION ALL BY NAME SELECT false AS counts
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'monthly_returns', *
    FROM (
        SELECT true AS counts, * EXCLUDE (row_id, file_name) FROM monthly_returns
        UNION ALL BY NAME SELECT false AS counts
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
)
SELECT table_name, column_name, 'not_null' AS rule, count(*) FILTER (counts AND value IS NULL) AS violations
FROM cells WHERE table_name = 'provider_import' AND column_name <> 'parent_org'
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'max_length',
    count(*) FILTER (length(value) > IF(column_name IN ('parent_org', 'org_name', 'reason_status'), 255, 50))
FROM cells
WHERE table_name = 'monthly_returns' OR column_name IN ('org_code', 'parent_org', 'org_name', 'reason_status')
GROUP BY ALL
