SELECT crime_type, years_served::INT AS years_served, count(*) AS still_inside,
    avg(capped_months - 12 * years_served) AS mean_months_left,
    avg((capped_months <= 12 * years_served + 12)::INT) AS share_out_in_a_year
FROM (SELECT crime_type, capped_months, unnest(range(30)) AS years_served FROM stays)
WHERE capped_months > 12 * years_served
GROUP BY 1, 2
