-- uses: inbox_verdicts
SELECT file_name, CAST(try_strptime(file_name, '%Y-%m.csv') AS DATE) AS claimed_month, period_month
FROM inbox_verdicts
WHERE period_values = 1 AND (claimed_month = period_month) IS NOT TRUE
