-- uses: returns
WITH RECURSIVE links AS (
    SELECT a.parent_key, a.month_start AS last_month, b.parent_key AS successor, count(*) AS moved
    FROM (FROM returns WHERE parent_key <> '' QUALIFY month_start = max(month_start) OVER (PARTITION BY parent_key)) a
    JOIN return_months m ON m.month_start = a.month_start
    JOIN returns b ON b.org_code = a.org_code AND b.month_start = m.next_month AND b.parent_key <> ''
    GROUP BY a.parent_key, a.month_start, b.parent_key
    QUALIFY row_number() OVER (PARTITION BY a.parent_key ORDER BY count(*) DESC, b.parent_key) = 1
),
walks AS (
    SELECT *, successor AS final_parent, 1 AS hop_count FROM links
    UNION ALL
    SELECT w.parent_key, w.last_month, w.successor, w.moved, l.successor, hop_count + 1
    FROM walks w JOIN links l ON l.parent_key = w.final_parent
)
FROM walks WHERE final_parent NOT IN (SELECT parent_key FROM links)
