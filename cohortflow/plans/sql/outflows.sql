SELECT time_step, crime_type, admissions * (1 - 0.43::DOUBLE) AS total_population,
    'pre-trial' AS compartment, 'prison' AS outflow_to
FROM result_of(fill_missing_steps)
