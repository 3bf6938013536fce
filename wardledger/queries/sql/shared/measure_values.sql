-- uses: monthly
measure_values AS (
    SELECT file_name, row_id, is_total, measure, value,
        CASE WHEN regexp_full_match(value, '[0-9]{1,9}') THEN CAST(value AS BIGINT) END AS number
    FROM monthly UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(att_|over4h_|wait_|adm_|direct_)')))
)
