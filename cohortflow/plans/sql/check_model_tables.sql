-- Tables that the library builds break no rule but the one that is a warning.
SELECT 'single_length_curve' AS rule, crime_type AS subject, false AS is_error
FROM stays GROUP BY crime_type HAVING count(DISTINCT capped_months) = 1
