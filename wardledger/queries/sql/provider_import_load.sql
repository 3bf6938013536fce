WITH versions AS (
    SELECT DISTINCT *,
        CASE
            WHEN provider_key IS NULL OR org_code IS NULL OR org_name IS NULL OR valid_from IS NULL
                OR valid_to IS NULL OR is_current IS NULL OR reason_status IS NULL OR load_timestamp IS NULL
                OR last_seen_month IS NULL THEN 'null_value'
            WHEN length(org_code) > 50 OR greatest(length(parent_org), length(org_name), length(reason_status)) > 255
                THEN 'too_long'
            WHEN is_current <> (valid_to = DATE '9999-12-31') THEN 'wrong_flag'
        END AS fault
    FROM provider_import
)
SELECT * EXCLUDE (fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN count(*) OVER (PARTITION BY fault, provider_key) > 1 THEN 'repeated_key'
        WHEN is_current AND count(*) OVER (PARTITION BY fault, is_current, lower(rtrim(org_code, ' '))) > 1
            THEN 'two_current_versions'
    END AS reason
FROM versions
UNION ALL
SELECT *, 'exact_copy' FROM (FROM provider_import EXCEPT ALL SELECT DISTINCT * FROM provider_import)
