csv_lines AS (SELECT * FROM archive_lines WHERE ends_with(file_name, '.csv'))
