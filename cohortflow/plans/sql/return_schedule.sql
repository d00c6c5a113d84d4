SELECT month_no(released_on) + 12 * years_out AS time_step, crime_type,
    sum([0.215, 0.1462, 0.0731][years_out])::DOUBLE AS expected_returns
FROM (SELECT *, unnest([1, 2, 3]) AS years_out FROM stays WHERE released_on IS NOT NULL)
GROUP BY 1, 2
