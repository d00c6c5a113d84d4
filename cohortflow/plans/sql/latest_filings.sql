SELECT * EXCLUDE released_on FROM (
    SELECT DISTINCT ON (record_id) record_id, source_year,
        as_date(latest_release_date) AS released_on, * EXCLUDE (record_id, source_year)
    FROM custody_records ORDER BY ALL DESC NULLS LAST
)
