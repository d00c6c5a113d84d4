SELECT admit_year, crime_class, years_after, count(*) AS stays,
    count(released_on) FILTER (los_days <= 365 * years_after) AS released,
    released / count(*) AS released_share
FROM (SELECT *, unnest(generate_series(1, 2020 - admit_year))::INT AS years_after FROM stays)
GROUP BY admit_year, crime_class, years_after
