-- The squared error is least where early^2 / k + late^2 / (252 - k) is greatest. Two such
-- fractions that differ do so by more than 1e-9, so whole billionths compare them exactly.
WITH splits AS (
    SELECT crime_type, k,
        coalesce(sum(admissions) FILTER (time_step <= k), 0) AS early,
        coalesce(sum(admissions) FILTER (time_step > k), 0) AS late
    FROM (SELECT *, unnest(generate_series(24, 228)) AS k FROM result_of(monthly_admissions))
    WHERE time_step BETWEEN 1 AND 252 GROUP BY ALL
)
SELECT crime_type, (k + 1)::INT AS shift_step, early / k AS mean_before,
    late / (252 - k) AS mean_after
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY crime_type
    ORDER BY (early * early * (252 - k) + late * late * k) * 1000000000 // (k * (252 - k)) DESC, k
) = 1
