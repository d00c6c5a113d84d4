SELECT crime_type, stays, over_cap, list_avg(days) AS mean_days,
    days[(stays * 25 + 99) // 100] AS p25_days, days[(stays * 50 + 99) // 100] AS p50_days,
    days[(stays * 75 + 99) // 100] AS p75_days, days[(stays * 90 + 99) // 100] AS p90_days
FROM (
    SELECT crime_type, count(*) AS stays, count(*) FILTER (los_days > 10950) AS over_cap,
        list_sort(list(least(los_days, 10950))) AS days
    FROM stays GROUP BY crime_type
)
