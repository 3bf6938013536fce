-- uses: events
event_counts AS (
    SELECT file_name, status, count(*) AS event_count
    FROM (
        SELECT current_month AS file_name, status FROM renamed
        UNION ALL SELECT current_month, status FROM recoded
        UNION ALL SELECT current_month, status FROM added_removed
        UNION ALL SELECT reappeared_in_month, status FROM reappeared
    )
    GROUP BY ALL
),
category_counts (category, event_count) AS (
    SELECT 'Recoded (same org name and parent name, code changed)', count(*) FROM recoded
    UNION ALL
    SELECT 'Renamed or reparented (same code, org name and/or parent name changed)', count(*) FROM renamed
    UNION ALL
    SELECT 'Added (new code, no matching identity found)', count(*) FROM additions
    UNION ALL
    SELECT 'Removed (code gone, no matching identity found)', count(*) FROM removals
    UNION ALL
    SELECT 'Removed then reappeared (code came back in a later month)', count(*) FROM reappeared
)
