SELECT month_no(last_received) AS time_step, crime_type, count(*) AS reentries,
    count(*) FILTER (held) AS still_held, avg(last_received - admitted) AS mean_days_since_first
FROM interpreted
WHERE last_received > admitted AND crime1 IS DISTINCT FROM 'NO CRIME RECORD AVAIL'
GROUP BY 1, 2
