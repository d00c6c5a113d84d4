WITH contents AS (
    SELECT DISTINCT coalesce(COLUMNS(* EXCLUDE source_year)::VARCHAR, '') FROM custody_records
), variety AS (
    SELECT record_id, count(*) AS versions FROM contents GROUP BY ALL
)
SELECT record_id, count(*) AS copies, versions, min(source_year) AS first_year,
    max(source_year) AS last_year, count(*) FILTER (outcome = 'stay') AS stays
FROM interpreted JOIN variety USING (record_id)
GROUP BY ALL HAVING copies > 1
