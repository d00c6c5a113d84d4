SELECT year(eligible_on)::INT AS eligible_year, crime_class, count(*) AS eligible,
    count(*) FILTER (released_on <= eligible_on) AS released_by_then,
    count(*) FILTER (released_on > eligible_on) AS released_later,
    count(*) FILTER (released_on IS NULL) AS not_released,
    (quantile_disc(released_on - eligible_on, 0.5) FILTER (released_on > eligible_on))::INT
        AS median_wait_days
FROM (SELECT *, as_date(parole_eligibility_date) AS eligible_on FROM stays)
WHERE eligible_on <= DATE '2021-02-28'
GROUP BY ALL
