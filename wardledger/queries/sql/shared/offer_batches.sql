-- uses: batch_verdicts
starting_dimension AS (FROM dim_provider WHERE false),
offered AS (
    SELECT batch_id AS turn, TRY_CAST(report_month || '-01' AS DATE) AS month_start, org_code, parent_org, org_name
    FROM staged_batches
    WHERE batch_id IN (SELECT batch_id FROM batch_verdicts WHERE verdict = 'ok')
)
