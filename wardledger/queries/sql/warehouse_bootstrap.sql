SELECT object_name, unnest(names) AS column_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS column_no, row_count
FROM (
    SELECT 'staging' AS object_name, list(column_name) AS names, 0 AS row_count FROM (DESCRIBE staged_month)
    UNION ALL SELECT 'staging_provider', ['org_code', 'parent_org', 'org_name'], 0
    UNION ALL SELECT 'dim_provider', list(column_name), (SELECT count(*) FROM dim_provider) FROM (DESCRIBE dim_provider)
    UNION ALL SELECT 'dim_date', list(column_name), (SELECT count(*) FROM dim_date) FROM (DESCRIBE dim_date)
)
