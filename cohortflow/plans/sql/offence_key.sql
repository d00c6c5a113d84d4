SELECT record_id, source_year,
    concat(crime1, '|', class1) AS crime1, concat(crime2, '|', class2) AS crime2,
    concat(crime3, '|', class3) AS crime3, concat(crime4, '|', class4) AS crime4
FROM custody_records
