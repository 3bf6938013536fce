-- uses: offer_staging, merged
SELECT * EXCLUDE (step, opened_by, provider_key, code_key, watched, move)
FROM merged WHERE move = 'opened' AND reason_status = 'New provider'
