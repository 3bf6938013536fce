-- uses: monthly_audit, series
SELECT org_code, list(file_no ORDER BY file_no) AS file_numbers,
    min(file_name) AS first_file, max(file_name) AS last_file,
    CAST(count(*) FILTER (gap > 0) + 1 AS INTEGER) AS spell_count, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT *, file_no - lag(file_no) OVER (PARTITION BY org_code ORDER BY file_no) - 1 AS gap FROM series)
GROUP BY ALL
