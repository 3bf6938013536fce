-- uses: series
movements AS (
    SELECT *,
        count(*) FILTER (is_gone) OVER same_identity AS gone_count,
        count(*) FILTER (NOT is_gone) OVER same_identity AS arrived_count,
        row_number() OVER (PARTITION BY pair_no, name_key, parent_key, is_gone ORDER BY row_id) AS place,
        gone_count > 0 AND arrived_count > 0 AND name_key || parent_key <> '' AS is_recode
    FROM (
        SELECT pair_no, previous_month, current_month, was_there AS is_gone, unnest(IF(was_there, earlier, later))
        FROM aligned WHERE was_there <> is_there
    )
    WINDOW same_identity AS (PARTITION BY pair_no, name_key, parent_key)
),
renamed AS (
    SELECT
        CASE
            WHEN earlier.name_key = later.name_key THEN 'Parent name changed'
            WHEN earlier.parent_key = later.parent_key THEN 'Org name changed'
            ELSE 'Org name and parent name changed'
        END AS status,
        previous_month, current_month, later.org_code,
        earlier.org_name AS previous_org_name, later.org_name AS current_org_name,
        earlier.parent_org AS previous_parent_name, later.parent_org AS current_parent_name
    FROM aligned
    WHERE earlier.name_key <> later.name_key OR earlier.parent_key <> later.parent_key
),
recoded AS (
    SELECT
        IF(gone_count + arrived_count = 2, 'Recoded', 'Recoded (ambiguous match — check by eye)') AS status,
        previous_month, current_month,
        IF(g.is_gone, g.org_name, a.org_name) AS org_name,
        IF(g.is_gone, g.parent_org, a.parent_org) AS parent_name,
        IF(g.is_gone, g.org_code, '') AS previous_org_code,
        IF(NOT a.is_gone, a.org_code, '') AS current_org_code
    FROM (FROM movements WHERE is_recode AND is_gone) g
    FULL JOIN (FROM movements WHERE is_recode AND NOT is_gone) a
        USING (previous_month, current_month, name_key, parent_key, place, gone_count, arrived_count)
),
removals AS (FROM movements WHERE is_gone AND NOT is_recode),
additions AS (FROM movements WHERE NOT is_gone AND NOT is_recode),
added_removed AS (
    SELECT IF(is_gone, 'Removed', 'Added') AS status,
        previous_month, current_month, org_code, org_name, parent_org AS parent_name
    FROM movements WHERE NOT is_recode
),
reappeared AS (
    SELECT
        IF(r.name_key = s.name_key AND r.parent_key = s.parent_key, 'Removed then reappeared',
            'Reappeared with different identity (possible code reuse)') AS status,
        r.org_code, r.org_name AS removed_org_name, r.parent_org AS removed_parent_name,
        s.org_name AS reappeared_org_name, s.parent_org AS reappeared_parent_name,
        r.previous_month AS last_seen_month, r.current_month AS went_missing_month,
        s.file_name AS reappeared_in_month, s.file_no - r.pair_no AS months_missing
    FROM removals r JOIN series s ON s.org_code IS NOT DISTINCT FROM r.org_code AND s.file_no > r.pair_no
    QUALIFY s.file_no = min(s.file_no) OVER (PARTITION BY r.org_code, r.pair_no)
)
