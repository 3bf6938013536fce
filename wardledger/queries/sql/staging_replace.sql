FROM staged_month
