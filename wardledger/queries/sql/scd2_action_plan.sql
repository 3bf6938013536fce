WITH latest AS (
    SELECT max(report_month) FROM staged_month WHERE regexp_full_match(report_month, '(19|2\d)\d\d-(0[1-9]|1[0-2])')
),
staged AS (
    SELECT *, lower(rtrim(org_code, ' ')) AS code_key
    FROM staged_month WHERE report_month = (FROM latest) AND org_code IS NOT NULL
),
stored AS (SELECT *, lower(rtrim(org_code, ' ')) AS code_key FROM dim_provider)
SELECT code_key,
    CASE
        WHEN provider_key IS NULL THEN IF(code_key IN (SELECT code_key FROM stored), 'reappeared', 'new')
        WHEN s.org_code IS NULL
            THEN IF(date_diff('month', last_seen_month, CAST((FROM latest) || '-01' AS DATE)) >= 2, 'expired', 'grace')
        WHEN lower(rtrim(s.org_name, ' ')) IS DISTINCT FROM lower(rtrim(v.org_name, ' '))
            OR lower(rtrim(s.parent_org, ' ')) IS DISTINCT FROM lower(rtrim(v.parent_org, ' ')) THEN 'changed'
        ELSE 'seen'
    END AS action,
    provider_key, v.org_name AS old_name, v.parent_org AS old_parent, s.org_name AS new_name, s.parent_org AS new_parent
FROM staged s FULL JOIN (FROM stored WHERE is_current) v USING (code_key)
WHERE (FROM latest) IS NOT NULL
