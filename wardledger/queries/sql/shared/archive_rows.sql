-- uses: archive, records
header_names AS (
    SELECT file_name, header,
        list_transform(header, lambda h: lower(regexp_replace(h, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS tidy,
        list_transform(header, lambda h: regexp_replace(lower(h), '[^a-z0-9]', '', 'g')) AS bare
    FROM headers
),
located AS (
    SELECT file_name, header,
        coalesce(
            list_position([h IN ('org code', 'orgcode', 'org_code', 'org-code') FOR h IN tidy], true),
            list_position(bare, 'orgcode')
        ) AS code_no,
        coalesce(
            list_position([h IN ('org name', 'orgname', 'org_name', 'org-name') FOR h IN tidy], true),
            list_position(bare, 'orgname')
        ) AS name_no,
        coalesce(
            list_position([h IN (
                'parent name', 'parent org', 'parentorg', 'parent_org', 'parent org name', 'parentorgname'
            ) FOR h IN tidy], true),
            list_position([h IN ('parentname', 'parentorg', 'parentorgname') FOR h IN bare], true)
        ) AS parent_no
    FROM header_names
),
audited_files AS (SELECT file_name FROM located WHERE code_no IS NOT NULL),
audited_rows AS (
    SELECT line_id AS row_id, file_name, cells[code_no] AS org_code,
        IF(name_no IS NULL, '', cells[name_no]) AS org_name,
        IF(parent_no IS NULL, '', cells[parent_no]) AS parent_org
    FROM records JOIN located USING (file_name)
    WHERE row_no > 0 AND code_no IS NOT NULL
)
