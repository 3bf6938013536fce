WITH versions AS (SELECT *, lower(rtrim(org_code, ' ')) AS code_key FROM dim_provider),
outermost AS (
    SELECT * FROM versions own
    WHERE valid_from < valid_to AND NOT EXISTS (
        FROM versions other
        WHERE other.code_key = own.code_key AND other.valid_from <= own.valid_from
            AND (other.valid_to, other.valid_from, other.provider_key) > (own.valid_to, own.valid_from, own.provider_key)
    )
),
ends AS (
    SELECT provider_key, least(valid_to, lead(valid_from) OVER (PARTITION BY code_key ORDER BY valid_from)) AS new_end
    FROM outermost
)
SELECT provider_key, org_code, parent_org, org_name, valid_from, coalesce(new_end, valid_from) AS valid_to,
    coalesce(new_end, valid_from) = DATE '9999-12-31' AS is_current, reason_status, last_seen_month
FROM versions LEFT JOIN ends USING (provider_key)
