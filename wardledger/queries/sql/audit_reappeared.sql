-- uses: monthly_audit, events
FROM reappeared
