SELECT crime_type, duration, exits, at_risk FROM result_of(release_hazard)
