-- uses: monthly
SELECT code_key, org_code, count(*) AS row_count, min(file_name) AS first_file, max(file_name) AS last_file,
    count(*) OVER (PARTITION BY code_key) AS spelling_count
FROM monthly
WHERE NOT is_total AND org_code IS NOT NULL
GROUP BY code_key, org_code
QUALIFY spelling_count > 1
