-- uses: monthly_audit, events
FROM recoded WHERE status <> 'Recoded'
