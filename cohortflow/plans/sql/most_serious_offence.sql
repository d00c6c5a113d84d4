SELECT record_id, source_year, lead_crime AS crime, crime_class, crime_type FROM interpreted
