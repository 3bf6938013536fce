-- uses: returns
SELECT ['month_parent', 'month', 'parent', 'all'][grouping(month_start, folded_parent) + 1] AS grain,
    month_start, folded_parent AS parent_key, count(*) AS return_count,
    CAST(sum(attendances) AS BIGINT) AS attendances, CAST(sum(breaches) AS BIGINT) AS breaches,
    CAST(sum(admissions) AS BIGINT) AS admissions,
    1 - sum(breaches) / nullif(sum(attendances), 0) AS performance,
    sum(admissions) / nullif(sum(attendances), 0) AS admission_rate
FROM returns
GROUP BY CUBE (month_start, folded_parent)
HAVING count(*) > 0
