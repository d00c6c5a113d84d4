WITH receipts AS (
    SELECT DISTINCT person_id, unnest([admitted, last_received]) AS received FROM interpreted
), followed AS (
    SELECT crime_class, coalesce((
        SELECT min(received) FROM receipts r
        WHERE r.person_id = s.person_id AND received > s.released_on
    ) - released_on, 9999) AS days
    FROM stays s WHERE person_id IS NOT NULL AND released_on <= DATE '2017-12-31'
)
SELECT crime_class, count(*) AS releases,
    avg((days BETWEEN 1 AND 365)::INT) AS share_12,
    avg((days BETWEEN 366 AND 730)::INT) AS share_24,
    avg((days BETWEEN 731 AND 1095)::INT) AS share_36,
    avg((days > 1095)::INT) AS share_none
FROM followed GROUP BY ALL
