-- uses: inbox, records, expected_header
inbox_rows AS (
    SELECT file_name, row_no,
        v[1] AS period, v[2] AS org_code, v[3] AS parent_org, v[4] AS org_name,
        v[5] AS att_type1, v[6] AS att_type2, v[7] AS att_other,
        v[8] AS att_booked_type1, v[9] AS att_booked_type2, v[10] AS att_booked_other,
        v[11] AS over4h_type1, v[12] AS over4h_type2, v[13] AS over4h_other,
        v[14] AS over4h_booked_type1, v[15] AS over4h_booked_type2, v[16] AS over4h_booked_other,
        v[17] AS wait_4_12h, v[18] AS wait_12h_plus,
        v[19] AS adm_type1, v[20] AS adm_type2, v[21] AS adm_other, v[22] AS direct_admissions,
        len(fields) > len(header) AS has_surplus,
        coalesce(regexp_full_match(upper(v[1]), '[\s\pZ]*TOTAL[\s\pZ]*'), false) AS is_total,
        list_bool_or(list_transform(v, lambda x, i: length(x) > IF(i IN (3, 4), 255, 50))) AS too_long
    FROM (
        SELECT *, list_transform(expected, lambda name: cells[list_position(header, name)]) AS v
        FROM (SELECT *, (FROM expected_header) AS expected FROM records JOIN headers USING (file_name))
        WHERE row_no > 0
    )
)
