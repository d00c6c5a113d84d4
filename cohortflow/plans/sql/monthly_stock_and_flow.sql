WITH grid AS (
    SELECT crime_type, unnest(generate_series(min(time_step), 254))::INT AS step
    FROM stays GROUP BY crime_type
), spans AS (
    SELECT crime_type, time_step AS enters, month_no(end_date) AS leaves FROM stays
)
SELECT crime_type, step AS time_step,
    count(*) FILTER (enters = step) AS admissions,
    count(*) FILTER (leaves = step) AS releases,
    count(*) FILTER (enters <= step AND leaves > step) AS population
FROM grid JOIN spans USING (crime_type) GROUP BY ALL
