-- uses: returns, revisions
SELECT month_start, org_code, origin, revision_id, parent_org, org_name, COLUMNS('^(att_|over4h_|wait_|adm_|direct_)')
FROM (
    SELECT *, 'original' AS origin FROM returns ANTI JOIN winners USING (month_start, org_code)
    UNION ALL BY NAME
    SELECT *, 'revised' AS origin FROM winners SEMI JOIN returns USING (month_start, org_code)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM winners ANTI JOIN returns USING (month_start, org_code)
)
