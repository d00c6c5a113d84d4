SELECT time_step, crime_type, count(*) AS admissions FROM stays GROUP BY ALL
