-- uses: offer_files, merged
FROM versions
