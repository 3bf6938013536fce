SELECT last_seen_month, count(*) AS version_count FROM dim_provider GROUP BY ALL
