-- uses: monthly_audit, events
-- DuckDB counts edits in bytes, so each pair of names is first rewritten in one-byte letters.
SELECT current_month, previous_org_code, current_org_code, previous_org_name, current_org_name,
    CAST(levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN old_letters], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN new_letters], '')
    ) AS INTEGER) AS edit_distance
FROM (
    SELECT current_month, r.org_code AS previous_org_code, a.org_code AS current_org_code,
        r.org_name AS previous_org_name, a.org_name AS current_org_name,
        string_split(r.name_key, '') AS old_letters, string_split(a.name_key, '') AS new_letters,
        list_sort(list_distinct(old_letters || new_letters)) AS letters
    FROM removals r JOIN additions a USING (current_month, parent_key)
    WHERE parent_key <> '' AND r.name_key <> '' AND a.name_key <> ''
)
WHERE edit_distance IN (1, 2)
