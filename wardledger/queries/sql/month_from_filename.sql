SELECT row_id, file_name, parse_filename(file_name, true) AS claimed_month FROM monthly_returns
