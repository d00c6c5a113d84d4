SELECT crime_type, mm,
    count(*) FILTER (given < 360 * mm) AS below_minimum,
    count(*) FILTER (given = 360 * mm) AS at_minimum,
    count(*) FILTER (given > 360 * mm) AS above_minimum,
    count(*) - count(given) AS unreadable,
    at_minimum / nullif(count(given), 0) AS share_at_minimum
FROM (SELECT *, if(min_sentence = 'LIFE', 36000, term_days(min_sentence)) AS given FROM stays)
JOIN offence_minimums ON crime = crime_type AND mm > 0
GROUP BY crime_type, mm
