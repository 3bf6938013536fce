-- uses: returns
WITH ranked AS (
    SELECT month_start, org_code, folded_parent AS parent_key, 1 - breaches / attendances AS performance,
        rank() OVER (PARTITION BY month_start, folded_parent ORDER BY performance DESC) AS league_rank,
        count(*) OVER (PARTITION BY month_start, folded_parent) AS peer_count
    FROM returns WHERE attendances > 0
)
SELECT a.*, b.league_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b ON b.org_code = a.org_code AND b.month_start + INTERVAL 1 MONTH = a.month_start
