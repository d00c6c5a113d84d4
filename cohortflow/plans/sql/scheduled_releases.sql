SELECT crime_type, due AS time_step, count(*) AS releases,
    count(*) FILTER (end_date < DATE '2021-03-01') AS overdue,
    (sum(count(*)) OVER (PARTITION BY crime_type ORDER BY due DESC) - count(*))::BIGINT AS remaining
FROM (SELECT *, greatest(month_no(end_date), 255) AS due FROM stays WHERE held)
GROUP BY crime_type, due
