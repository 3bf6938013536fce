-- uses: offer_staging, merged
SELECT month_start, s.org_code, valid_from AS version_from, reason_status,
    CAST(nullif(regexp_extract(COLUMNS('^(att_|over4h_|wait_|adm_|direct_).*'), '^[0-9]{1,9}$'), '') AS BIGINT) AS "\0"
FROM mergeable_staging s JOIN merged v ON v.is_current AND v.code_key = lower(rtrim(s.org_code, ' '))
