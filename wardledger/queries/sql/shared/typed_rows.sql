-- uses: monthly
typed_rows AS (
    SELECT row_id, file_name, month_start, is_total, org_code, code_key, org_name, parent_org,
        folded_parent, name_key, parent_key,
        CAST(nullif(regexp_extract(COLUMNS('^(att_|over4h_|wait_|adm_|direct_).*'), '^[0-9]{1,9}$'), '') AS BIGINT)
            AS "\0"
    FROM monthly
)
