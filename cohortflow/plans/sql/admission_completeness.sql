WITH filed AS (
    SELECT admit_year, crime_type, source_year - admit_year AS delay FROM stays
    WHERE source_year BETWEEN 2000 AND 2020
), growth AS (
    SELECT step, (count(*) FILTER (delay < step)) / count(*) AS known_before
    FROM (SELECT *, unnest(generate_series(1, 2020 - admit_year)) AS step FROM filed)
    WHERE delay <= step AND admit_year >= 2000 GROUP BY step
)
SELECT *, stays / nullif(share_filed, 0) AS expected_stays FROM (
    SELECT *, (
        SELECT coalesce(product(known_before), 1) FROM growth WHERE step > 2020 - admit_year
    ) * if(admit_year <= 2020, 1, NULL) AS share_filed
    FROM (SELECT admit_year, crime_type, count(*) AS stays FROM filed GROUP BY ALL)
)
