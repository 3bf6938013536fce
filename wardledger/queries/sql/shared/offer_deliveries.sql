-- uses: timely_files
starting_dimension AS (FROM dim_provider WHERE false),
offered AS (
    SELECT file_name AS turn, month_start, org_code, parent_org, org_name
    FROM loadable_rows SEMI JOIN timely_files USING (file_name)
)
