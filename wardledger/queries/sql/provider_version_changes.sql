SELECT provider_key, lag(provider_key) OVER earlier AS previous_key, org_code, valid_from, reason_status,
    lower(rtrim(org_name, ' ')) IS DISTINCT FROM lower(rtrim(lag(org_name) OVER earlier, ' ')) AS name_changed,
    lower(rtrim(parent_org, ' ')) IS DISTINCT FROM lower(rtrim(lag(parent_org) OVER earlier, ' ')) AS parent_changed,
    CAST(date_diff('month', lag(valid_to) OVER earlier, valid_from) AS INTEGER) AS gap_months
FROM dim_provider
WINDOW earlier AS (PARTITION BY lower(rtrim(org_code, ' ')) ORDER BY provider_key)
QUALIFY previous_key IS NOT NULL
