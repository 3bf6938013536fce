-- uses: batch_verdicts
SELECT batch_id, month_values FROM batch_verdicts WHERE month_values <> 1
