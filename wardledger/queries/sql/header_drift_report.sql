-- uses: inbox, records, expected_header
SELECT DISTINCT file_name, header_name,
    list_position(expected, header_name) AS expected_no, list_position(header, header_name) AS actual_no,
    CASE WHEN actual_no IS NULL THEN 'missing' WHEN expected_no IS NULL THEN 'unknown' ELSE 'moved' END AS drift
FROM (
    SELECT *, unnest(expected || header) AS header_name
    FROM (SELECT *, (FROM expected_header) AS expected FROM headers)
)
WHERE expected_no IS DISTINCT FROM actual_no
