SELECT record_id, admitted, time_step, month(admitted) || '/' || year(admitted) AS month_label,
    capped_months AS duration
FROM stays WHERE crime_type = 'BRINE SMUGGLING 3RD|B'
