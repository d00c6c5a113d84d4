WITH days AS (
    SELECT crime_type, count(*) AS ended,
        count(*) FILTER (admit_year >= 2010) AS recent,
        count(*) FILTER (admit_year >= 2010 AND is_released) AS recent_released,
        (count(*) FILTER (is_released))::DOUBLE AS d,
        sum(ended) OVER longer AS n, sum(recent) OVER longer AS r
    FROM observed_stays GROUP BY crime_type, observed_days
    WINDOW longer AS (PARTITION BY crime_type ORDER BY observed_days DESC)
)
SELECT crime_type, sum(ended - recent)::BIGINT AS earlier_stays,
    sum(recent)::BIGINT AS recent_stays, sum(recent_released)::BIGINT AS observed,
    sum(d * r / n) AS expected,
    sum(if(n = 1, 0, d * (r / n) * (1 - r / n) * (n - d) / (n - 1))) AS variance,
    variance > 0 AND pow(observed - expected, 2) > 3.841 * variance AS differs
FROM days GROUP BY crime_type HAVING earlier_stays > 0 AND recent_stays > 0
