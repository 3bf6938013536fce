-- uses: measure_values
SELECT file_name, measure,
    CAST(coalesce(sum(number) FILTER (NOT is_total), 0) AS BIGINT) AS detail_sum,
    count(*) FILTER (NOT is_total AND number IS NULL) AS unusable_rows,
    CAST(nullif(regexp_extract(first(value ORDER BY row_id) FILTER (is_total), '^[0-9]{1,18}$'), '') AS BIGINT)
        AS stated_total,
    stated_total - detail_sum AS difference
FROM measure_values
GROUP BY file_name, measure
