-- uses: entities
WITH totals AS (
    SELECT entity_code, month_start, count(*) AS code_count,
        CAST(sum(attendances) AS BIGINT) AS attendances, CAST(sum(breaches) AS BIGINT) AS breaches
    FROM entity_returns GROUP BY ALL
)
SELECT a.*, b.attendances AS previous_attendances
FROM totals a LEFT JOIN totals b ON b.entity_code = a.entity_code AND b.month_start + INTERVAL 1 MONTH = a.month_start
