-- uses: monthly
SELECT row_id, name_key, parent_key FROM monthly
