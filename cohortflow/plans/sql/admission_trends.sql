WITH grid AS (
    SELECT crime_type,
        unnest((SELECT generate_series(min(time_step), max(time_step)) FROM stays))::INT
            AS time_step
    FROM result_of(distinct_offences)
), sums AS (
    SELECT crime_type, time_step, coalesce(m.admissions, 0) AS admissions,
        coalesce(sum(m.admissions) OVER (series ROWS 11 PRECEDING), 0)::BIGINT AS last_12,
        coalesce(sum(m.admissions) OVER (series ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING), 0)
            ::BIGINT AS previous_12
    FROM grid LEFT JOIN result_of(monthly_admissions) m USING (crime_type, time_step)
    WINDOW series AS (PARTITION BY crime_type ORDER BY time_step)
)
SELECT *, last_12 / nullif(previous_12, 0) AS year_ratio,
    (rank() OVER (PARTITION BY time_step ORDER BY last_12 DESC))::INT AS month_rank
FROM sums
