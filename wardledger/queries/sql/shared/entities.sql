-- uses: returns
telling AS (
    SELECT DISTINCT org_code, name_key, parent_key
    FROM returns
    ANTI JOIN (SELECT name_key, parent_key FROM returns GROUP BY name_key, parent_key, month_start HAVING count(*) > 1)
        USING (name_key, parent_key)
    WHERE name_key || parent_key <> ''
),
reachable (org_code, other) AS (
    SELECT org_code, org_code FROM returns
    UNION
    SELECT r.org_code, b.org_code
    FROM reachable r JOIN telling a ON a.org_code = r.other JOIN telling b USING (name_key, parent_key)
),
entity_returns AS (
    FROM returns JOIN (SELECT org_code, min(other) AS entity_code FROM reachable GROUP BY ALL) USING (org_code)
)
