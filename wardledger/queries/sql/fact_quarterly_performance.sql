-- uses: returns, loadable_files
SELECT CAST(year(month_start) AS INTEGER) AS calendar_year, CAST(quarter(month_start) AS INTEGER) AS quarter,
    folded_parent AS parent_key, count(DISTINCT month_start) AS months_reported, count(*) AS fact_count,
    CAST(sum(attendances) AS BIGINT) AS attendances, CAST(sum(breaches) AS BIGINT) AS breaches,
    1 - sum(breaches) / nullif(sum(attendances), 0) AS performance
FROM returns
WHERE file_name IN (SELECT file_name FROM loadable_files)
GROUP BY 1, 2, 3
