-- uses: monthly_audit, events
SELECT current_month, name_key, parent_key, is_gone, org_code, place FROM movements
