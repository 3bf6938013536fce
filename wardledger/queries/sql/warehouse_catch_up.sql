-- uses: offer_backlog, merged
FROM versions
