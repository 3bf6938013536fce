-- uses: offer_staging, merged
SELECT * EXCLUDE (step, opened_by, code_key, watched, move) FROM merged WHERE move = 'closed'
