SELECT 'prison' AS compartment, 'release' AS outflow_to, hazard AS total_population,
    duration AS compartment_duration, crime_type
FROM result_of(release_hazard)
