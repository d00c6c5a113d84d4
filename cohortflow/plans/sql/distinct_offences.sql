SELECT DISTINCT crime_type FROM stays
