SELECT 'release' AS compartment, 'release' AS outflow_to, 1::DOUBLE AS total_population,
    1 AS compartment_duration, crime_type
FROM result_of(distinct_offences)
