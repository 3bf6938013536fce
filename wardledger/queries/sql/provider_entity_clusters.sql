-- uses: entities
SELECT DISTINCT org_code, entity_code, count(DISTINCT org_code) OVER entity AS code_count,
    min(month_start) OVER entity AS first_month, max(month_start) OVER entity AS last_month
FROM entity_returns
WINDOW entity AS (PARTITION BY entity_code)
