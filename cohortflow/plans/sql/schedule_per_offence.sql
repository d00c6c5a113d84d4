SELECT unnest(['release', 'release', 'release', 'release', 'release_full']) AS compartment,
    unnest(['prison', 'prison', 'prison', 'release_full', 'release_full']) AS outflow_to,
    unnest([0.215, 0.1462, 0.0731, 0.57, 1])::DOUBLE AS total_population,
    unnest([12, 24, 36, 36, 36]) AS compartment_duration,
    crime_type
FROM result_of(distinct_offences)
