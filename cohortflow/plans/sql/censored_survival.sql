WITH counts AS (
    SELECT crime_type, ((observed_days * 12 + 364) // 365)::INT AS duration,
        count(*) FILTER (is_released) AS releases, count(*) FILTER (NOT is_released) AS censored
    FROM observed_stays GROUP BY ALL
), rates AS (
    SELECT crime_type, duration,
        (sum(releases + censored) OVER (PARTITION BY crime_type ORDER BY duration DESC))::BIGINT
            AS at_risk,
        releases, censored, releases / at_risk AS hazard
    FROM counts
)
SELECT *, product(1 - hazard) OVER (PARTITION BY crime_type ORDER BY duration) AS survival
FROM rates
