SELECT crime_type, count(*) AS population FROM stays WHERE held GROUP BY ALL
