-- uses: monthly
FROM monthly_returns WHERE row_id NOT IN (SELECT row_id FROM monthly WHERE is_total)
