SELECT (row_number() OVER (ORDER BY stays DESC, crime_type))::INT AS position, crime_type, stays
FROM result_of(offence_frequency)
QUALIFY position <= 500
