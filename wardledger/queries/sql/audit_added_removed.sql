-- uses: monthly_audit, events
FROM added_removed
