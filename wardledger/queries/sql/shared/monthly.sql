monthly AS (
    SELECT *,
        coalesce(regexp_full_match(upper(period), '[\s\pZ]*TOTAL[\s\pZ]*'), false) AS is_total,
        CASE WHEN regexp_full_match(file_name, '(19|2\d)\d\d-(0[1-9]|1[0-2])\.csv')
            THEN CAST(file_name[:7] || '-01' AS DATE) END AS month_start,
        CAST(try_strptime(regexp_extract(period, '^[^-]*-([A-Za-z]+-(19|2\d)\d\d)$', 1), '%B-%Y') AS DATE)
            AS period_month,
        lower(rtrim(org_code, ' ')) AS code_key,
        lower(rtrim(parent_org, ' ')) AS folded_parent,
        lower(regexp_replace(coalesce(org_name, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS name_key,
        lower(regexp_replace(coalesce(parent_org, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS parent_key,
        coalesce(greatest(length(org_name), length(parent_org)) > 255, false)
            OR coalesce(list_max(list_transform(
                [*COLUMNS('^(period|org_code|att_|over4h_|wait_|adm_|direct_)')], lambda v: length(v)
            )) > 50, false) AS too_long
    FROM monthly_returns
)
