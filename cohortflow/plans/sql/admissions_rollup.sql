SELECT level,
    if(level <> 'total', admit_year, NULL) AS admit_year,
    if(level IN ('class', 'offence'), crime_class, NULL) AS crime_class,
    if(level = 'offence', crime_type, NULL) AS crime_type,
    count(*) AS stays, count(DISTINCT person_id) AS people,
    sum(capped_months)::BIGINT AS custody_months
FROM (SELECT *, unnest(['offence', 'class', 'year', 'total']) AS level FROM stays)
GROUP BY 1, 2, 3, 4
