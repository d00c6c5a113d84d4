SELECT record_id, source_year, los_days, least(los_days, 10950) AS capped_days, los_months,
    capped_months
FROM stays
