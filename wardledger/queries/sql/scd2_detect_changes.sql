-- uses: offer_staging, merged
SELECT org_code, provider_key FROM merged WHERE move = 'closed'
