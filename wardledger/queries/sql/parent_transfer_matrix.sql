-- uses: monthly_audit, series
SELECT current_month, earlier.parent_key AS from_parent, later.parent_key AS to_parent, count(*) AS moved,
    count(*) / sum(count(*)) OVER (PARTITION BY current_month, earlier.parent_key) AS moved_share
FROM aligned
GROUP BY current_month, earlier.parent_key, later.parent_key
QUALIFY from_parent <> to_parent
