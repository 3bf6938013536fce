-- uses: monthly
SELECT file_name, period, count(*) AS row_count, is_total, strftime(period_month, '%Y-%m') AS report_month,
    coalesce(strftime(period_month, '%Y-%m.csv') = file_name, false) AS matches_file
FROM monthly
GROUP BY ALL
