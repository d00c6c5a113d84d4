SELECT row_number() OVER (ORDER BY time_step, crime_type) - 1 AS row_no, time_step, crime_type,
    admissions AS total_population
FROM result_of(monthly_admissions)
