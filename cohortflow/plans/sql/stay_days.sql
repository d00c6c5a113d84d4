SELECT los_days, count(*) AS records FROM interpreted GROUP BY ALL
