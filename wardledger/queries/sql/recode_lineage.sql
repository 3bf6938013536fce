-- uses: monthly_audit, events
WITH RECURSIVE links AS (
    FROM recoded WHERE status = 'Recoded' AND previous_org_code IS NOT NULL AND current_org_code IS NOT NULL
),
walks (org_code, recoded_month, final_org_code, final_month, hop_count) AS (
    SELECT previous_org_code, current_month, current_org_code, current_month, 1 FROM links
    UNION ALL
    SELECT org_code, recoded_month, arg_min(current_org_code, current_month), min(current_month), hop_count + 1
    FROM walks JOIN links ON previous_org_code = final_org_code AND current_month > final_month
    GROUP BY org_code, recoded_month, hop_count
)
FROM walks QUALIFY hop_count = max(hop_count) OVER (PARTITION BY org_code, recoded_month)
