SELECT provider_key, CAST(date_diff('month', valid_from, last_seen_month) AS INTEGER) AS months_in_use
FROM dim_provider
