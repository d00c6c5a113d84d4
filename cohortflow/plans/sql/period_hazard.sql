SELECT crime_type, m::INT AS duration, count(*) AS at_risk,
    count(*) FILTER (m = capped_months) AS exits, exits / at_risk AS hazard
FROM (SELECT crime_type, time_step, capped_months, unnest(range(1, capped_months + 1)) m FROM stays)
WHERE time_step + m - 1 BETWEEN 193 AND 252
GROUP BY crime_type, m
