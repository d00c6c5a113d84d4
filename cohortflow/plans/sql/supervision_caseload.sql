WITH periods AS (
    SELECT coalesce(county, '') AS county, released_on,
        coalesce(
            as_date(parole_board_discharge_date),
            greatest(as_date(max_expiration_date_parole), as_date(post_release_max_expiration))
        ) AS expires
    FROM interpreted WHERE NOT held
), months AS (
    SELECT step::INT AS time_step, last_day(DATE '1999-12-01' + to_months(step::INT)) AS month_end
    FROM generate_series(1, 254) AS steps(step)
)
SELECT county, time_step, count(*) AS caseload,
    count(*) FILTER (last_day(released_on) = month_end) AS new_cases
FROM periods JOIN months ON released_on <= month_end AND expires > month_end
GROUP BY ALL
