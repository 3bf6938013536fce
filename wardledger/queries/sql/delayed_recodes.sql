-- uses: monthly_audit, events
SELECT a.org_code AS new_org_code, a.current_month AS added_month,
    r.org_code AS old_org_code, r.current_month AS removed_month, a.pair_no - r.pair_no AS files_apart
FROM additions a JOIN removals r USING (name_key, parent_key)
WHERE r.pair_no < a.pair_no AND name_key || parent_key <> ''
QUALIFY a.org_code IS DISTINCT FROM r.org_code AND row_number() OVER (
    PARTITION BY a.org_code, a.pair_no
    ORDER BY r.pair_no DESC, a.org_code IS DISTINCT FROM r.org_code, r.org_code NULLS FIRST
) = 1
