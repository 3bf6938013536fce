SELECT provider_key, org_code, parent_org, org_name, valid_from,
    IF(valid_to = latest[1], DATE '9999-12-31', valid_to) AS valid_to,
    is_current OR valid_to = latest[1] AS is_current,
    reason_status, least(last_seen_month, latest[2]) AS last_seen_month
FROM (SELECT *, (SELECT max(month_start, 2) FROM dim_date) AS latest FROM dim_provider)
WHERE valid_from < latest[1] AND latest[2] IS NOT NULL
