WITH texts AS (
    SELECT source_year, coalesce(COLUMNS('date|^dob$|^post_release_max_expiration$'), '')
    FROM custody_records
), cells AS (
    SELECT *, as_date(text) AS day
    FROM texts UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE source_year)))
)
SELECT source_year, column_name,
    count(*) FILTER (text = '') AS blanks,
    count(day) FILTER (contains(text, '/')) AS slash_dates,
    count(day) FILTER (contains(text, '-')) AS iso_dates,
    count(*) FILTER (text = 'NONE') AS none_tokens,
    count(*) FILTER (text = 'LIFE') AS life_tokens,
    count(*) - count(day) - blanks - none_tokens - life_tokens AS unreadable,
    min(day) AS min_date, max(day) AS max_date
FROM cells GROUP BY source_year, column_name
