SELECT * REPLACE (252 AS time_step) FROM result_of(total_population)
