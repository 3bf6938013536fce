-- uses: monthly_audit, events
SELECT previous_month, current_month, is_gone, org_code, org_name, parent_org FROM movements
