-- uses: returns
SELECT month_start,
    CAST(row_number() OVER (PARTITION BY month_start ORDER BY wait_12h_plus DESC, org_code) AS INTEGER) AS place,
    org_code, org_name, parent_org, wait_12h_plus AS long_waits,
    wait_12h_plus / sum(wait_12h_plus) OVER (PARTITION BY month_start) AS month_share
FROM returns
WHERE wait_12h_plus > 0
QUALIFY place <= 10
