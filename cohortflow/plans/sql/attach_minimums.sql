SELECT record_id, admitted, los_months, crime_type, mm
FROM stays LEFT JOIN offence_minimums ON crime = crime_type
