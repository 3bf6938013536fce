WITH listed AS (
    SELECT *, file_name[:-5] AS claimed_month,
        CASE WHEN regexp_full_match(claimed_month, '(19|2\d)\d\d-(0[1-9]|1[0-2])')
            THEN CAST(claimed_month || '-01' AS DATE) END AS month_start
    FROM folder_files WHERE ends_with(file_name, '.csv')
)
SELECT folder, file_name,
    CAST(row_number() OVER in_order AS INTEGER) AS file_no,
    lag(file_name) OVER in_order AS previous_file,
    claimed_month, month_start,
    CAST(date_diff('month', (
        SELECT max(o.month_start) FROM listed o WHERE o.folder = f.folder AND o.month_start < f.month_start
    ), month_start) - 1 AS INTEGER) AS months_skipped,
    EXISTS (
        FROM listed o WHERE o.folder = f.folder AND o.file_name > f.file_name AND o.delivered_at < f.delivered_at
    ) AS is_late
FROM listed f
WINDOW in_order AS (PARTITION BY folder ORDER BY file_name)
