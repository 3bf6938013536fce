-- uses: timely_files
WITH loaded AS (
    SELECT 'old' AS history, month_start FROM timely_files UNION ALL SELECT 'new', month_start FROM loadable_files
),
expiries AS (
    SELECT *, (
        SELECT min(b.month_start) FROM loaded b
        WHERE b.history = a.history AND date_diff('month', a.month_start, b.month_start) >= 2
    ) AS expiry
    FROM loaded a
),
sightings AS (
    SELECT *,
        CASE
            WHEN lag(month_start) OVER earlier IS NULL THEN 'New provider'
            WHEN lag(expiry) OVER earlier < month_start THEN 'Reappeared'
            WHEN lag(watched) OVER earlier IS DISTINCT FROM watched THEN 'Attribute change'
        END AS reason,
        least(lead(month_start) OVER earlier, expiry, DATE '9999-12-31') AS holds_until
    FROM (SELECT *, [lower(rtrim(org_name, ' ')), folded_parent] AS watched FROM loadable_rows)
    JOIN expiries USING (month_start)
    WINDOW earlier AS (PARTITION BY history, code_key ORDER BY month_start)
),
spans AS (
    SELECT history, code_key, min(month_start) AS valid_from, max(holds_until) AS valid_to,
        (arg_min([org_code, parent_org, org_name, reason], month_start), max(month_start), valid_to) AS content
    FROM (SELECT *, count(reason) OVER (PARTITION BY history, code_key ORDER BY month_start) AS nth FROM sightings)
    GROUP BY history, code_key, nth
)
SELECT code_key, valid_from,
    CASE WHEN o.history IS NULL THEN 'insert' WHEN n.history IS NULL THEN 'delete' ELSE 'update' END AS repair,
    o.valid_to AS old_valid_to, n.valid_to AS new_valid_to
FROM (FROM spans WHERE history = 'old') o FULL JOIN (FROM spans WHERE history = 'new') n USING (code_key, valid_from)
WHERE o.content IS DISTINCT FROM n.content
