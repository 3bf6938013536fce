-- uses: monthly_audit, series
SELECT file_name, row_id, org_code, parent_org, org_name FROM series
