-- uses: load_moves
SELECT CAST(batch_id AS VARCHAR) AS source,
    (
        SELECT max(s.report_month) FROM staged_batches s
        WHERE s.batch_id = v.batch_id AND regexp_full_match(s.report_month, '(19|2\d)\d\d-(0[1-9]|1[0-2])')
    ) AS report_month,
    verdict, row_count, changed_found, changed_closed, changed_opened, new_inserted, reappeared, expired,
    last_seen_updated, IF(opened > 0, keys_used - opened + 1, NULL) AS first_key,
    IF(opened > 0, keys_used, NULL) AS last_key
FROM batch_verdicts v
LEFT JOIN (
    SELECT *, changed_opened + new_inserted + reappeared AS opened,
        CAST(sum(opened) OVER (ORDER BY batch_id) AS BIGINT) AS keys_used
    FROM load_moves
) USING (batch_id)
