SELECT crime_class, months_past, count(*) AS at_risk,
    count(*) FILTER (minimum + months_past = los_months) AS exits, exits / at_risk AS hazard
FROM (
    SELECT crime_class, los_months, ceil(12 * mm) AS minimum,
        unnest(generate_series(-12, 24))::INT AS months_past
    FROM stays JOIN offence_minimums ON crime = crime_type AND mm > 0 AND mm < 100
)
WHERE minimum + months_past BETWEEN 1 AND los_months
GROUP BY crime_class, months_past
