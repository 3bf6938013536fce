-- uses: offer_staging, merged
FROM versions
