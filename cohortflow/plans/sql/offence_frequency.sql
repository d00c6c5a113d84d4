SELECT crime_type, count(*) AS stays FROM stays GROUP BY ALL
