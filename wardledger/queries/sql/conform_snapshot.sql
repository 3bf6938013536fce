-- uses: archive_rows
FROM audited_rows
