-- uses: monthly_audit, events
FROM renamed
