SELECT time_step, crime_type, admissions AS total_population, 'pre-trial' AS compartment,
    'prison' AS outflow_to
FROM result_of(fill_missing_steps)
