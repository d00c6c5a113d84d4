SELECT los_months, count(*) AS stays, min(los_days) AS min_days, max(los_days) AS max_days
FROM stays GROUP BY ALL
