-- uses: returns
FROM (
    SELECT month_start, org_code,
        unnest(['type1', 'type2', 'other', 'booked_type1', 'booked_type2', 'booked_other']) AS kind,
        unnest([*COLUMNS('^att_')]) AS attended,
        unnest([*COLUMNS('^over4h_')]) AS over_four_hours
    FROM returns
)
WHERE over_four_hours > attended
