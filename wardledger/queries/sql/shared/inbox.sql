csv_lines AS (SELECT * FROM inbox_lines WHERE ends_with(file_name, '.csv'))
