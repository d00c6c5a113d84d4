SELECT crime_type, capped_months AS duration, count(*) AS exits FROM stays GROUP BY ALL
