-- uses: monthly_audit, events
FROM recoded
