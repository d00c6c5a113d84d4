SELECT record_id, source_year, coalesce(custody_status, '') AS custody_status, admitted, end_date,
    los_days, los_months, time_step, crime_class, crime_type
FROM stays
