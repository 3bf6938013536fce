SELECT org_code, parent_org, org_name FROM staged_month
