-- uses: offer_batches, merged
load_moves AS (
    SELECT turn AS batch_id, strftime(month_start, '%Y-%m') AS report_month,
        count(*) FILTER (move = 'closed') AS changed_found,
        count(*) FILTER (move = 'closed') AS changed_closed,
        count(*) FILTER (move = 'opened' AND reason_status = 'Attribute change') AS changed_opened,
        count(*) FILTER (move = 'opened' AND reason_status = 'New provider') AS new_inserted,
        count(*) FILTER (move = 'opened' AND reason_status = 'Reappeared') AS reappeared,
        count(*) FILTER (move = 'expired') AS expired,
        count(*) FILTER (move = 'touched') AS last_seen_updated
    FROM loads JOIN states ON step = load_no
    GROUP BY ALL
)
