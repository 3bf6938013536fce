-- uses: monthly
SELECT file_name, list(org_code) FROM monthly WHERE NOT is_total AND org_code IS NOT NULL GROUP BY 1
