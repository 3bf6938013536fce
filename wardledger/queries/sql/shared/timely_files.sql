-- uses: loadable_files
timely_files AS (
    SELECT file_name, month_start
    FROM loadable_files LEFT JOIN (FROM folder_files WHERE folder = 'monthly') USING (file_name)
    QUALIFY month_start = max(month_start) OVER (ORDER BY delivered_at NULLS LAST, file_name)
)
