SELECT step::INT AS time_step,
    ((step + 23999) % 12 + 1) || '/' || ((step + 23999) // 12) AS month_label,
    first_step, last_step
FROM (SELECT *, unnest(generate_series(first_step, last_step)) AS step FROM result_of(step_bounds))
WHERE step NOT IN (SELECT time_step FROM stays)
