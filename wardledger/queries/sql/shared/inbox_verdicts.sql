-- uses: inbox_rows
inbox_profiles AS (
    SELECT file_name, header, (FROM expected_header) AS expected,
        count(row_no) AS row_count,
        count(*) FILTER (is_total) AS totals_rows,
        count(DISTINCT [period]) FILTER (NOT is_total) AS period_values,
        max(CAST(try_strptime(regexp_extract(period, '^[^-]*-([A-Za-z]+-(19|2\d)\d\d)$', 1), '%B-%Y') AS DATE))
            AS period_month,
        bool_or(has_surplus) AS has_surplus,
        bool_or(too_long AND NOT is_total) AS too_long
    FROM headers LEFT JOIN inbox_rows USING (file_name)
    GROUP BY file_name, header
),
inbox_verdicts AS (
    SELECT *,
        CASE
            WHEN has_surplus THEN 'surplus_fields'
            WHEN NOT list_contains(header, 'Period') THEN 'no_period_column'
            WHEN totals_rows <> 1 THEN 'totals_rows'
            WHEN period_values <> 1 THEN 'period_values'
            WHEN period_month IS NULL THEN 'period_unparsed'
            WHEN strftime(period_month, '%Y-%m.csv') <> file_name THEN 'month_mismatch'
            WHEN list_unique(header) < len(header) OR NOT list_has_all(expected, header) THEN 'unknown_column'
            WHEN too_long THEN 'too_long'
            ELSE 'ok'
        END AS verdict
    FROM inbox_profiles
),
staged_inbox AS (
    SELECT * EXCLUDE (file_name, row_no, has_surplus, is_total, too_long), file_name[:7] AS report_month
    FROM inbox_rows
    WHERE NOT is_total AND file_name IN (SELECT file_name FROM inbox_verdicts WHERE verdict = 'ok')
)
