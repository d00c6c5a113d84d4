WITH grid AS (
    SELECT crime_type, unnest(generate_series(min(time_step), 254))::INT AS step
    FROM stays GROUP BY crime_type
), curve AS (
    SELECT crime_type, age, avg((capped_months > age)::INT) AS still_inside
    FROM (SELECT crime_type, capped_months, unnest(range(360)) AS age FROM stays) GROUP BY ALL
), ages AS (
    SELECT crime_type, step, step - time_step AS age, month_no(end_date) AS leaves
    FROM grid JOIN stays USING (crime_type) WHERE time_step <= step
)
SELECT crime_type, step AS time_step, count(*) FILTER (leaves > step) AS population,
    coalesce(sum(still_inside), 0) AS modelled_population
FROM ages LEFT JOIN curve USING (crime_type, age) GROUP BY ALL
