-- uses: mergeable_staging, loadable_files
starting_dimension AS (FROM dim_provider),
offered AS (
    SELECT 0 AS turn, month_start, org_code, parent_org, org_name FROM mergeable_staging
    UNION ALL
    SELECT year(month_start) * 12 + month(month_start), month_start, org_code, parent_org, org_name
    FROM loadable_rows r
    WHERE (FROM sound_dimension)
        AND NOT EXISTS (FROM dim_date d WHERE d.month_start > r.month_start)
        AND NOT EXISTS (FROM mergeable_staging s WHERE s.month_start > r.month_start)
)
