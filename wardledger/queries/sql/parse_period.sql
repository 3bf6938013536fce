-- uses: monthly
SELECT DISTINCT period, strftime(period_month, '%Y-%m') AS report_month FROM monthly
