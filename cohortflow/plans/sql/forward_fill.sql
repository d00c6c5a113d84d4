WITH latest AS (
    SELECT * FROM saved_populations QUALIFY export_id = max(export_id) OVER (PARTITION BY time_step)
), grid AS (
    SELECT crime_type,
        unnest(generate_series(first_step, (SELECT max(time_step) FROM latest)))::INT AS time_step
    FROM (SELECT crime_type, min(time_step) AS first_step FROM latest GROUP BY ALL)
), sourced AS (
    SELECT *, (SELECT max(l.time_step) FROM latest l WHERE l.time_step <= g.time_step) AS from_step
    FROM grid g
)
SELECT s.crime_type, s.time_step,
    CASE WHEN from_step = s.time_step THEN coalesce(total_population, 0) END AS observed,
    coalesce(total_population, 0) AS filled, from_step
FROM sourced s LEFT JOIN latest l ON l.crime_type = s.crime_type AND l.time_step = from_step
