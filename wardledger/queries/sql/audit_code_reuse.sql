-- uses: monthly_audit, events
FROM reappeared WHERE status <> 'Removed then reappeared'
