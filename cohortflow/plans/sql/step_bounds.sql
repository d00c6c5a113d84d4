SELECT min(time_step) AS first_step, max(time_step) AS last_step FROM stays
