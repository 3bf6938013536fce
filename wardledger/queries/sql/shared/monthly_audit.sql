audited_files AS (SELECT DISTINCT file_name FROM monthly_returns),
audited_rows AS (SELECT row_id, file_name, org_code, org_name, parent_org FROM monthly_returns)
