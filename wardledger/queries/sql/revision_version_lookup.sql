-- uses: revisions
SELECT revision_id, report_month, r.org_code,
    CASE
        WHEN month_start IS NULL THEN 'bad_month'
        WHEN provider_key IS NOT NULL THEN 'matched'
        WHEN lower(rtrim(r.org_code, ' ')) IN (SELECT lower(rtrim(org_code, ' ')) FROM dim_provider) THEN 'no_version'
        ELSE 'unknown_code'
    END AS outcome,
    provider_key, v.org_name AS version_name, v.parent_org AS version_parent
FROM typed_revisions r
LEFT JOIN dim_provider v ON lower(rtrim(v.org_code, ' ')) = lower(rtrim(r.org_code, ' '))
    AND valid_from <= month_start AND month_start < valid_to
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY provider_key DESC) = 1
