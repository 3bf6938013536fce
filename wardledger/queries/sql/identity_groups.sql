-- uses: monthly_audit, events
SELECT DISTINCT current_month, name_key, parent_key, gone_count, arrived_count,
    CASE
        WHEN name_key || parent_key = '' THEN 'blank'
        WHEN arrived_count = 0 THEN 'removed'
        WHEN gone_count = 0 THEN 'added'
        WHEN gone_count + arrived_count = 2 THEN 'one_to_one'
        WHEN gone_count > arrived_count THEN 'merge'
        WHEN gone_count < arrived_count THEN 'split'
        ELSE 'many_to_many'
    END AS shape
FROM movements
