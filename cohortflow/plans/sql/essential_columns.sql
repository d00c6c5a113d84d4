SELECT record_id, source_year, custody_status, date_received_original, date_received_current,
    latest_release_date, earliest_release_date, conditional_release_date,
    crime1, class1, crime2, class2, crime3, class3, crime4, class4, min_sentence, max_sentence
FROM custody_records
