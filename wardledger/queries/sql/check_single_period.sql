-- uses: inbox_verdicts
SELECT file_name, period_values FROM inbox_verdicts WHERE period_values <> 1
