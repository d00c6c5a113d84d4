WITH visits AS (
    SELECT person_id, admitted, min(crime_type) AS crime_type
    FROM stays WHERE person_id IS NOT NULL GROUP BY person_id, admitted
)
SELECT a.crime_type AS from_type, b.crime_type AS to_type, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY a.crime_type) AS share
FROM visits a ASOF JOIN visits b ON a.person_id = b.person_id AND a.admitted < b.admitted
GROUP BY a.crime_type, b.crime_type
