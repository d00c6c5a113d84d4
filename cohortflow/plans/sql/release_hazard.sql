SELECT row_number() OVER (ORDER BY size DESC, crime_type, duration) - 1 AS position,
    crime_type, duration, exits, cumulative_exits,
    size - cumulative_exits + exits AS at_risk,
    exits / at_risk AS hazard,
    (size - cumulative_exits) / size AS still_inside
FROM (
    SELECT *,
        (sum(exits) OVER (PARTITION BY crime_type ORDER BY duration))::BIGINT AS cumulative_exits,
        (sum(exits) OVER (PARTITION BY crime_type))::BIGINT AS size
    FROM result_of(duration_histogram)
)
