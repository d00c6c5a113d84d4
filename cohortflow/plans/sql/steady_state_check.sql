SELECT crime_type, avg(capped_months) AS mean_months,
    (count(*) FILTER (time_step BETWEEN 193 AND 252)) / 60 AS monthly_admissions,
    monthly_admissions * mean_months AS implied_population,
    count(*) FILTER (held) AS population,
    population / nullif(implied_population, 0) AS ratio
FROM stays GROUP BY crime_type
