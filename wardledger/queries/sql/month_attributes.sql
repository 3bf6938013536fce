SELECT provider_key, valid_from, CAST(year(valid_from) * 12 + month(valid_from) AS INTEGER) AS month_sequence,
    CAST(year(valid_from) AS INTEGER) AS calendar_year, CAST(month(valid_from) AS INTEGER) AS month_number,
    monthname(valid_from) AS month_name
FROM dim_provider
