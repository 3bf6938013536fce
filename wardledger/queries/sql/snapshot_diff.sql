-- uses: monthly_audit, series
SELECT previous_month, current_month,
    count(*) FILTER (was_there AND is_there) AS retained,
    count(*) FILTER (earlier.name_key <> later.name_key OR earlier.parent_key <> later.parent_key) AS identity_changed,
    count(*) FILTER (NOT is_there) AS gone,
    count(*) FILTER (NOT was_there) AS arrived
FROM aligned
GROUP BY ALL
