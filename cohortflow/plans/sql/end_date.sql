SELECT record_id, source_year, released_on, projected, end_date, los_days,
    ceil(los_days * 12 / 365)::INT AS los_months,
    if(los_days > 10950, 360, ceil(los_days * 12 / 365))::INT AS duration
FROM interpreted
