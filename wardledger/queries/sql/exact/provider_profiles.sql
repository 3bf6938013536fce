-- uses: returns
SELECT org_code,
    sum(coalesce(att_type1, 0) + coalesce(att_booked_type1, 0)) / sum(attendances) AS type1_share,
    sum(coalesce(att_type2, 0) + coalesce(att_booked_type2, 0)) / sum(attendances) AS type2_share,
    sum(coalesce(att_other, 0) + coalesce(att_booked_other, 0)) / sum(attendances) AS other_share,
    log10(avg(attendances)) AS log_size
FROM returns
GROUP BY org_code
HAVING sum(attendances) > 0
