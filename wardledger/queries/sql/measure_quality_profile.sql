-- uses: measure_values
SELECT file_name, measure, count(*) - count(value) AS null_values, count(number) AS count_values,
    count(value) - count(number) AS other_values, count(*) FILTER (number = 0) AS zero_values,
    max(number) AS max_count, avg(number) AS mean_count,
    first(value ORDER BY copies DESC, value) FILTER (number IS NULL AND value IS NOT NULL) AS commonest_other
FROM (SELECT *, count(*) OVER (PARTITION BY file_name, measure, value) AS copies FROM measure_values WHERE NOT is_total)
GROUP BY ALL
