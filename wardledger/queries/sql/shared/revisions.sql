typed_revisions AS (
    SELECT DISTINCT revision_id, revised_at, report_month, org_code, parent_org, org_name,
        CASE WHEN regexp_full_match(report_month, '(19|2\d)\d\d-(0[1-9]|1[0-2])')
            THEN CAST(report_month || '-01' AS DATE) END AS month_start,
        CAST(nullif(regexp_extract(COLUMNS('^(att_|over4h_|wait_|adm_|direct_).*'), '^[0-9]{1,9}$'), '') AS BIGINT)
            AS "\0"
    FROM revised_returns
),
winners AS (
    SELECT *,
        CAST(coalesce(list_sum([*COLUMNS('^att_')]), 0) AS BIGINT) AS attendances,
        CAST(coalesce(list_sum([*COLUMNS('^over4h_')]), 0) AS BIGINT) AS breaches,
        count(*) OVER (PARTITION BY month_start, org_code) AS revision_count
    FROM typed_revisions
    WHERE org_code IS NOT NULL AND month_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_start, org_code ORDER BY revised_at DESC NULLS LAST, revision_id DESC
    ) = 1
)
