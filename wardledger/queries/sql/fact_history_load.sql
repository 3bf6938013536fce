-- uses: typed_rows, offer_files, merged
SELECT month_start, r.org_code, valid_from AS version_from, v.org_name, COLUMNS('^(att_|over4h_|wait_|adm_|direct_)')
FROM typed_rows r
JOIN merged v ON v.code_key = r.code_key AND valid_from <= month_start AND month_start < valid_to
WHERE row_id IN (SELECT row_id FROM loadable_rows)
