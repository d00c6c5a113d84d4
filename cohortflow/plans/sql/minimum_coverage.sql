SELECT coalesce(s.crime_type, crime) AS crime_type,
    CASE WHEN crime IS NULL THEN 'unlisted' WHEN s.crime_type IS NULL THEN 'unused'
         ELSE 'listed' END AS coverage,
    mm, count(s.crime_type) AS stays, count(*) FILTER (held) AS in_custody
FROM stays s FULL JOIN offence_minimums ON crime = s.crime_type
GROUP BY 1, 2, 3
