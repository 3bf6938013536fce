-- uses: offer_batches, merged
SELECT org_code, parent_org, org_name, valid_from, valid_to, is_current, reason_status, last_seen_month,
    turn AS opened_batch_id
FROM merged JOIN loads ON load_no = opened_by
