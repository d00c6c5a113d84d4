SELECT export_id, row_no, compartment, total_population, 252 AS time_step, crime_type
FROM saved_populations
