SELECT provider_key, problem, org_code, valid_from, valid_to
FROM (
    SELECT *, 'empty' AS problem FROM dim_provider WHERE valid_to = valid_from
    UNION ALL SELECT *, 'reversed' FROM dim_provider WHERE valid_to < valid_from
    UNION ALL SELECT *, 'flag' FROM dim_provider WHERE is_current <> (valid_to = DATE '9999-12-31')
    UNION ALL
    SELECT *, 'overlap' FROM dim_provider a
    WHERE EXISTS (
        FROM dim_provider b
        WHERE lower(rtrim(b.org_code, ' ')) = lower(rtrim(a.org_code, ' ')) AND b.provider_key <> a.provider_key
            AND greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to)
    )
)
