numbered_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS row_no
    FROM csv_lines WHERE line <> ''
),
records AS (
    SELECT file_name, line_id, row_no,
        list_transform(
            regexp_extract_all(
                ',' || IF(row_no = 0, regexp_replace(line, '^\x{FEFF}', ''), line), ',("(?:[^"]|"")*"?|[^,]*)', 1
            ),
            lambda f: IF(f[1] = '"', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f)
        ) AS fields,
        list_transform(fields, lambda f: IF(f IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ), NULL, f)) AS cells
    FROM numbered_lines
),
headers AS (
    SELECT file_name, coalesce(fields, []) AS header
    FROM (SELECT DISTINCT file_name FROM csv_lines)
    LEFT JOIN (SELECT * FROM records WHERE row_no = 0) USING (file_name)
)
