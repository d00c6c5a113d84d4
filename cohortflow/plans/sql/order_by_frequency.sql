SELECT crime_type, least(los_days, 10950) AS duration, count(*) AS exits,
    (sum(count(*)) OVER (PARTITION BY crime_type ORDER BY duration DESC))::BIGINT AS at_risk,
    exits / at_risk AS hazard
FROM stays GROUP BY crime_type, duration
ORDER BY sum(count(*)) OVER (PARTITION BY crime_type) DESC, crime_type, duration
