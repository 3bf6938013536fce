-- uses: batch_verdicts
SELECT batch_id, row_count, month_values, repeated_codes, bad_rows, verdict FROM batch_verdicts
