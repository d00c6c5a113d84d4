SELECT crime_type, mm, count(*) AS bound_stays,
    sum(capped_months - least((los_days * 9 + 364) // 365, 360))::BIGINT AS months_saved,
    months_saved / 60 AS beds_freed
FROM stays JOIN offence_minimums ON crime = crime_type
WHERE admit_year BETWEEN 2016 AND 2020 AND mm > 0
    AND if(min_sentence = 'LIFE', 36000, term_days(min_sentence)) = 360 * mm
GROUP BY crime_type, mm
