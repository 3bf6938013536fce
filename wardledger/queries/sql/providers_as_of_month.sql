SELECT month_start, lower(rtrim(parent_org, ' ')) AS parent_key, count(*) AS provider_count,
    count(*) FILTER (valid_from = month_start) AS opened_count
FROM (
    FROM dim_provider JOIN dim_date ON valid_from <= month_start AND month_start < valid_to
    QUALIFY provider_key = max(provider_key) OVER (PARTITION BY month_start, lower(rtrim(org_code, ' ')))
)
GROUP BY ALL
