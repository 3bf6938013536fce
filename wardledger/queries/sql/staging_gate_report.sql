-- uses: inbox_verdicts
SELECT file_name, row_count, totals_rows, period_values, verdict FROM inbox_verdicts
