-- uses: returns
SELECT org_code, month_start, attendances, breaches FROM returns WHERE attendances > 0
