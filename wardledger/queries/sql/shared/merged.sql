-- Applies "offered" to "starting_dimension" one load at a time. An all-null row keeps an empty state alive.
loads AS (SELECT *, row_number() OVER (ORDER BY turn) AS load_no FROM (SELECT DISTINCT turn, month_start FROM offered)),
load_rows AS (
    SELECT *, lower(rtrim(org_code, ' ')) AS code_key,
        [lower(rtrim(org_name, ' ')), lower(rtrim(parent_org, ' '))] AS watched
    FROM offered JOIN loads USING (turn, month_start)
),
states AS (
    SELECT 0::BIGINT AS step, 0::BIGINT AS opened_by, provider_key, org_code, parent_org, org_name,
        lower(rtrim(org_code, ' ')) AS code_key,
        [lower(rtrim(org_name, ' ')), lower(rtrim(parent_org, ' '))] AS watched,
        valid_from, valid_to, is_current, reason_status, last_seen_month, NULL::VARCHAR AS move
    FROM (FROM starting_dimension UNION ALL BY NAME SELECT NULL AS org_code)
    UNION ALL (
        SELECT load_no, opened_by, provider_key, org_code, parent_org, org_name, code_key, watched, valid_from,
            IF(next_move IN ('closed', 'expired'), month_start, valid_to),
            IF(next_move IN ('closed', 'expired'), false, is_current),
            reason_status, IF(next_move = 'touched', month_start, last_seen_month), next_move
        FROM (
            SELECT s.*, l.load_no, l.month_start,
                CASE
                    WHEN s.is_current IS NOT TRUE THEN NULL
                    WHEN r.code_key IS NULL
                        THEN IF(date_diff('month', s.last_seen_month, l.month_start) >= 2, 'expired', NULL)
                    WHEN r.watched IS DISTINCT FROM s.watched THEN 'closed'
                    WHEN s.last_seen_month <> l.month_start THEN 'touched'
                END AS next_move
            FROM states s
            JOIN loads l ON l.load_no = s.step + 1
            LEFT JOIN load_rows r ON r.load_no = l.load_no AND r.code_key = s.code_key
        )
        UNION ALL
        SELECT load_no, load_no, NULL, org_code, parent_org, org_name, code_key, watched,
            month_start, DATE '9999-12-31', true,
            CASE has_current WHEN true THEN 'Attribute change' WHEN false THEN 'Reappeared' ELSE 'New provider' END,
            month_start, 'opened'
        FROM load_rows
        LEFT JOIN (
            SELECT code_key, bool_or(is_current) AS has_current, any_value(watched) FILTER (is_current) AS live
            FROM states GROUP BY code_key
        ) USING (code_key)
        WHERE load_no = (SELECT max(step) + 1 FROM states) AND watched IS DISTINCT FROM live
    )
),
merged AS (FROM states WHERE step = (SELECT count(*) FROM loads) AND org_code IS NOT NULL),
versions AS (
    SELECT org_code, parent_org, org_name, valid_from, valid_to, is_current, reason_status, last_seen_month
    FROM merged
)
