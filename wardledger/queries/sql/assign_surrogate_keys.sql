-- uses: offer_files, merged
SELECT org_code, valid_from FROM versions
