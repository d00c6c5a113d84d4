SELECT * FROM result_of(monthly_admissions)
UNION ALL
SELECT time_step, (SELECT crime_type FROM stays ORDER BY time_step DESC, crime_type DESC LIMIT 1), 0
FROM result_of(missing_steps)
