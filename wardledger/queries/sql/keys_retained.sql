-- uses: monthly_audit, series
SELECT previous_month, current_month, org_code FROM pairs JOIN series ON file_name = previous_month
INTERSECT
SELECT previous_month, current_month, org_code FROM pairs JOIN series ON file_name = current_month
