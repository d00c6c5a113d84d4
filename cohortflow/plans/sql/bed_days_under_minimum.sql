-- Days are counted from admission: a year covers days [opens, closes) of a stay.
WITH stay_years AS (
    SELECT crime_type, admitted, los_days,
        least(los_days, if(mm > 0, floor(365 * mm), 0))::BIGINT AS required,
        unnest(generate_series(2000, 2020))::INT AS calendar_year
    FROM stays LEFT JOIN offence_minimums ON crime = crime_type
), placed AS (
    SELECT *, greatest(make_date(calendar_year, 1, 1) - admitted, 0) AS opens,
        greatest(make_date(calendar_year + 1, 1, 1) - admitted, 0) AS closes
    FROM stay_years
)
SELECT calendar_year, crime_type,
    sum(least(closes, los_days) - least(opens, los_days))::BIGINT AS bed_days,
    sum(least(closes, required) - least(opens, required))::BIGINT AS mandatory_days,
    mandatory_days / bed_days AS mandatory_share
FROM placed GROUP BY calendar_year, crime_type HAVING bed_days > 0
