SELECT 'prison' AS compartment, population AS total_population, 254 AS time_step, crime_type
FROM result_of(custody_counts)
