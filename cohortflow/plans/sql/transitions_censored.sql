WITH observed AS (
    SELECT crime_type, duration, hazard FROM result_of(censored_survival)
    WHERE releases > 0 AND duration < 360
), closed AS (
    SELECT * FROM observed
    UNION ALL
    SELECT DISTINCT crime_type, 360, 1 FROM observed_stays
    WHERE crime_type NOT IN (SELECT crime_type FROM observed WHERE hazard = 1)
)
SELECT 'prison' AS compartment, 'release' AS outflow_to, hazard AS total_population,
    duration AS compartment_duration, crime_type
FROM closed
UNION ALL
SELECT * FROM result_of(schedule_per_offence) SEMI JOIN observed_stays USING (crime_type)
