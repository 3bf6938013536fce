SELECT provider_key, org_code, parent_org, org_name, valid_from,
    count(*) OVER same_code AS version_count, min(valid_from) OVER same_code AS first_valid_from,
    CAST(date_diff('month', last_seen_month, latest) AS INTEGER) AS months_absent,
    coalesce(months_absent > 0, false) AS in_grace
FROM (SELECT *, (SELECT max(month_start) FROM dim_date) AS latest FROM dim_provider)
WINDOW same_code AS (PARTITION BY lower(rtrim(org_code, ' ')))
QUALIFY is_current
