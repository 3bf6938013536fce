SELECT count(*) AS row_count FROM staged_month
