SELECT crime_type, duration, exits, cumulative_exits FROM result_of(release_hazard)
