WITH expectations AS (
    SELECT *, avg(capped_months) OVER (PARTITION BY crime_type, admit_year) AS expected FROM stays
), memberships AS (
    SELECT unnest(['sex', 'ethnicity', 'county']) AS dimension,
        unnest([sex, ethnicity, county]) AS written, capped_months, expected
    FROM expectations
)
SELECT dimension, coalesce(written, '') AS group_value, count(*) AS stays,
    sum(capped_months)::BIGINT AS observed_months, sum(expected) AS expected_months,
    observed_months / expected_months AS ratio
FROM memberships GROUP BY dimension, group_value
