-- uses: archive_rows
SELECT file_name, header[code_no] AS code_header, header[name_no] AS name_header,
    header[parent_no] AS parent_header, code_no IS NOT NULL AS accepted
FROM located
