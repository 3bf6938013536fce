-- uses: monthly_audit, series
SELECT f.file_name, f.file_no, p.file_name AS previous_file, n.file_name AS next_file
FROM files f LEFT JOIN files p ON p.file_no = f.file_no - 1 LEFT JOIN files n ON n.file_no = f.file_no + 1
