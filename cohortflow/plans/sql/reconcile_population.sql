SELECT crime_type, count(*) AS in_custody,
    count(*) FILTER (outcome = 'stay') AS counted,
    count(*) FILTER (outcome = 'no_receipt_date') AS no_receipt_date,
    count(*) FILTER (outcome = 'reentry') AS reentry,
    count(*) FILTER (outcome = 'no_offence') AS no_offence,
    in_custody - counted - no_receipt_date - reentry - no_offence AS no_length
FROM interpreted WHERE held GROUP BY crime_type
