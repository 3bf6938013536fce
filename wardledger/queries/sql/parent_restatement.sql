-- uses: returns
WITH reported AS (SELECT month_start, folded_parent AS parent_key, sum(attendances) AS total FROM returns GROUP BY ALL),
restated AS (
    SELECT month_start, latest AS parent_key, sum(attendances) AS total
    FROM returns
    JOIN (SELECT org_code, arg_max_null(folded_parent, month_start) AS latest FROM returns GROUP BY ALL)
        USING (org_code)
    GROUP BY ALL
)
SELECT month_start, coalesce(a.parent_key, b.parent_key) AS parent_key,
    CAST(coalesce(a.total, 0) AS BIGINT) AS as_reported, CAST(coalesce(b.total, 0) AS BIGINT) AS as_restated
FROM (SELECT *, coalesce('=' || parent_key, '') AS tag FROM reported) a
FULL JOIN (SELECT *, coalesce('=' || parent_key, '') AS tag FROM restated) b USING (month_start, tag)
