SELECT record_id, source_year,
    as_date(r.date_received_original) AS date_received_original,
    as_date(r.date_received_current) AS date_received_current,
    as_date(r.latest_release_date) AS latest_release_date,
    as_date(r.parole_hearing_date) AS parole_hearing_date,
    as_date(r.max_expiration_date_parole) AS max_expiration_date_parole,
    as_date(r.post_release_max_expiration) AS post_release_max_expiration,
    as_date(r.parole_board_discharge_date) AS parole_board_discharge_date,
    as_date(r.dob) AS dob
FROM custody_records r
