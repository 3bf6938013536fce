-- uses: returns
SELECT a.month_start, a.folded_parent AS parent_key, count(*) AS provider_count,
    CAST(sum(a.attendances) AS BIGINT) AS attendances, CAST(sum(b.attendances) AS BIGINT) AS prior_attendances,
    sum(a.attendances) / nullif(sum(b.attendances), 0) - 1 AS growth
FROM returns a JOIN returns b ON b.org_code = a.org_code AND b.month_start + INTERVAL 1 YEAR = a.month_start
GROUP BY ALL
