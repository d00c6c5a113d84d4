SELECT 'pre-trial' AS compartment, 'prison' AS outflow_to, admissions AS total_population,
    time_step, crime_type
FROM result_of(monthly_admissions)
