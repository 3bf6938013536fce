FROM dim_provider WHERE is_current
