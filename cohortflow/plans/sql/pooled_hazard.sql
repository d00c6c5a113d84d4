WITH grouped AS (
    SELECT crime_type, capped_months AS duration,
        CASE WHEN count(*) OVER (PARTITION BY crime_type) >= 100 THEN crime_type
             ELSE 'OTHER|' || crime_class END AS offence_group
    FROM stays
), members AS (
    SELECT offence_group, count(DISTINCT crime_type) AS offences FROM grouped GROUP BY ALL
)
SELECT offence_group, duration, offences, count(*) AS exits,
    (sum(count(*)) OVER (PARTITION BY offence_group ORDER BY duration DESC))::BIGINT AS at_risk,
    exits / at_risk AS hazard
FROM grouped JOIN members USING (offence_group)
GROUP BY offence_group, duration, offences
