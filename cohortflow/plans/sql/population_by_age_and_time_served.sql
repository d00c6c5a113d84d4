SELECT crime_class, coalesce(sex, '') AS sex,
    (CASE WHEN born <= DATE '2021-02-28'
          THEN (2021 - year(born) - (strftime(born, '%m-%d') > '02-28')::INT) // 10 * 10
          ELSE -1 END)::INT AS age_band,
    ((DATE '2021-02-28' - admitted) // 365)::INT AS years_served,
    count(*) AS population
FROM (SELECT *, as_date(dob) AS born FROM stays WHERE held AND admitted <= DATE '2021-02-28')
GROUP BY ALL
