SELECT rule, key_value, count(*) AS row_count
FROM (
    SELECT 'provider_key' AS rule, CAST(provider_key AS VARCHAR) AS key_value FROM provider_import
    UNION ALL SELECT 'current_org_code', lower(rtrim(org_code, ' ')) FROM provider_import WHERE is_current
    UNION ALL SELECT 'month_start', CAST(month_start AS VARCHAR) FROM dim_date
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
