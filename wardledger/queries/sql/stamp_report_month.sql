-- uses: monthly
SELECT r.*, strftime(period_month, '%Y-%m') AS report_month
FROM monthly_returns r JOIN monthly USING (row_id)
WHERE NOT is_total
