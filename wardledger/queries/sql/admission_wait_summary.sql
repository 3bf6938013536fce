-- uses: returns
SELECT month_start, folded_parent AS parent_key,
    CAST(sum(admissions) AS BIGINT) AS admissions,
    CAST(coalesce(sum(direct_admissions), 0) AS BIGINT) AS direct_admissions,
    CAST(coalesce(sum(wait_4_12h), 0) AS BIGINT) AS waits_4_12h,
    CAST(coalesce(sum(wait_12h_plus), 0) AS BIGINT) AS waits_12h_plus,
    (waits_4_12h + waits_12h_plus) / nullif(sum(admissions), 0) AS delayed_share
FROM returns
GROUP BY month_start, folded_parent
