SELECT count(*) AS raw_rows,
    count(*) FILTER (outcome NOT IN ('no_receipt_date', 'reentry')) AS first_admissions,
    count(*) FILTER (outcome NOT IN ('no_receipt_date', 'reentry', 'no_offence')) AS known_offence,
    count(*) FILTER (outcome = 'stay') AS stays
FROM interpreted
