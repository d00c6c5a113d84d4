WITH shortened AS (
    SELECT crime_type,
        mm > 0 AND if(min_sentence = 'LIFE', 36000, term_days(min_sentence)) = 360 * mm AS binds,
        least((los_days * if(binds, 9, 12) + 364) // 365, 360) AS duration
    FROM stays LEFT JOIN offence_minimums ON crime = crime_type
)
SELECT 'prison' AS compartment, 'release' AS outflow_to,
    count(*) / sum(count(*)) OVER (PARTITION BY crime_type ORDER BY duration DESC)
        AS total_population,
    duration AS compartment_duration, crime_type
FROM shortened GROUP BY crime_type, duration
UNION ALL
SELECT * FROM result_of(schedule_per_offence)
