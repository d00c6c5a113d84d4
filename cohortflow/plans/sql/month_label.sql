SELECT time_step, count(*) AS admissions, month(admitted) || '/' || admit_year AS month_label
FROM stays GROUP BY ALL
