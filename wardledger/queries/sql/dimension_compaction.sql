WITH versions AS (
    SELECT *, lower(rtrim(org_code, ' ')) AS code_key, NOT is_current AND valid_from = valid_to AS is_empty,
        [lower(rtrim(org_name, ' ')), lower(rtrim(parent_org, ' '))] AS watched
    FROM dim_provider
),
linked AS (
    SELECT *,
        (
            lag(NOT is_current AND valid_from < valid_to) OVER earlier AND lag(valid_to) OVER earlier = valid_from
            AND lag(watched) OVER earlier IS NOT DISTINCT FROM watched AND valid_from < valid_to
        ) IS TRUE AS is_absorbed
    FROM versions WHERE NOT is_empty
    WINDOW earlier AS (PARTITION BY code_key ORDER BY provider_key)
),
runs AS (
    SELECT *, max(IF(is_absorbed, NULL, provider_key)) OVER (PARTITION BY code_key ORDER BY provider_key) AS surviving_key
    FROM linked
),
survivors AS (
    SELECT surviving_key, code_key, arg_min(valid_from, provider_key) AS valid_from,
        arg_max(valid_to, provider_key) AS valid_to, arg_max(is_current, provider_key) AS is_current,
        arg_max(last_seen_month, provider_key) AS last_seen_month
    FROM runs GROUP BY ALL
),
actions AS (
    SELECT provider_key, IF(is_absorbed, 'absorbed', 'kept') AS action, surviving_key FROM runs
    UNION ALL
    SELECT provider_key, 'dropped', (
        SELECT max(surviving_key) FROM survivors s
        WHERE s.code_key = v.code_key AND s.valid_from <= v.valid_from AND v.valid_from < s.valid_to
    )
    FROM versions v WHERE is_empty
)
SELECT * EXCLUDE (code_key) FROM actions LEFT JOIN survivors USING (surviving_key)
