SELECT crime_type, count(*) AS stays,
    avg(term_days(min_sentence) / 30) AS mean_min_months,
    avg(term_days(max_sentence) / 30) AS mean_max_months,
    avg(los_days * 12 / 365) AS mean_served_months,
    mean_served_months / mean_min_months AS share_of_min,
    mean_served_months / mean_max_months AS share_of_max
FROM stays
WHERE released_on IS NOT NULL AND term_days(min_sentence) > 0 AND term_days(max_sentence) > 0
GROUP BY crime_type
