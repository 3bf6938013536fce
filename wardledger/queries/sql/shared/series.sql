files AS (
    SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS file_no FROM audited_files
),
pairs AS (
    SELECT b.file_no AS pair_no, a.file_name AS previous_month, b.file_name AS current_month
    FROM files a JOIN files b ON b.file_no = a.file_no + 1
),
series AS (
    SELECT *,
        lower(regexp_replace(coalesce(org_name, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS name_key,
        lower(regexp_replace(coalesce(parent_org, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS parent_key
    FROM audited_rows JOIN files USING (file_name)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY file_name, org_code)
),
aligned AS (
    SELECT pairs.*, a AS earlier, b AS later, a.row_id IS NOT NULL AS was_there, b.row_id IS NOT NULL AS is_there
    FROM series a
    FULL JOIN series b ON b.file_no = a.file_no + 1 AND b.org_code IS NOT DISTINCT FROM a.org_code
    JOIN pairs ON pair_no = coalesce(b.file_no, a.file_no + 1)
)
