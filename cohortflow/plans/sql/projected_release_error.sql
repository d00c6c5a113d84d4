SELECT admit_year, crime_class, count(*) AS stays,
    count(*) FILTER (released_on < projected) AS early,
    count(*) FILTER (released_on = projected) AS on_time,
    count(*) FILTER (released_on > projected) AS late,
    avg(released_on - projected) AS mean_error_days,
    avg(abs(released_on - projected)) AS mean_abs_error_days
FROM stays WHERE released_on IS NOT NULL AND projected <> DATE '2222-02-22'
GROUP BY ALL
