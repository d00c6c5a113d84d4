WITH receipts AS (
    SELECT DISTINCT person_id, unnest([admitted, last_received]) AS received FROM interpreted
), followed AS (
    SELECT crime_class, released_on, (
        SELECT min(received) FROM receipts r
        WHERE r.person_id = s.person_id AND received > s.released_on AND year(received) <= 2020
    ) AS back_on
    FROM stays s WHERE person_id IS NOT NULL AND released_on < DATE '2020-12-31'
), counts AS (
    SELECT crime_class,
        (((coalesce(back_on, DATE '2020-12-31') - released_on) * 12 + 364) // 365)::INT AS duration,
        count(back_on) AS returned, count(*) - count(back_on) AS censored
    FROM followed GROUP BY ALL
), rates AS (
    SELECT crime_class, duration,
        (sum(returned + censored) OVER (PARTITION BY crime_class ORDER BY duration DESC))::BIGINT
            AS at_risk,
        returned, censored, returned / at_risk AS hazard
    FROM counts
)
SELECT *, product(1 - hazard) OVER (PARTITION BY crime_class ORDER BY duration) AS survival
FROM rates
