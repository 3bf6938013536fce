-- uses: inbox_verdicts
SELECT file_name, totals_rows FROM inbox_verdicts WHERE totals_rows <> 1
