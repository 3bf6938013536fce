-- uses: mergeable_staging
starting_dimension AS (FROM dim_provider),
offered AS (SELECT 1 AS turn, month_start, org_code, parent_org, org_name FROM mergeable_staging)
