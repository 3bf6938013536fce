-- uses: monthly_audit, event_counts
FROM category_counts
