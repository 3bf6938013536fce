-- uses: returns
SELECT month_start, department_type, count(*) FILTER (unbooked + booked > 0) AS provider_count,
    CAST(sum(unbooked + booked) AS BIGINT) AS attendances, CAST(sum(booked) AS BIGINT) AS booked,
    CAST(sum(slow + slow_booked) AS BIGINT) AS breaches, CAST(sum(admitted) AS BIGINT) AS admissions,
    1 - sum(slow + slow_booked) / nullif(sum(unbooked + booked), 0) AS performance
FROM (
    SELECT month_start, unnest(['type1', 'type2', 'other']) AS department_type,
        coalesce(unnest([att_type1, att_type2, att_other]), 0) AS unbooked,
        coalesce(unnest([att_booked_type1, att_booked_type2, att_booked_other]), 0) AS booked,
        coalesce(unnest([over4h_type1, over4h_type2, over4h_other]), 0) AS slow,
        coalesce(unnest([over4h_booked_type1, over4h_booked_type2, over4h_booked_other]), 0) AS slow_booked,
        coalesce(unnest([adm_type1, adm_type2, adm_other]), 0) AS admitted
    FROM returns
)
GROUP BY month_start, department_type
