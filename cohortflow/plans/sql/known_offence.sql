SELECT record_id, source_year, crime1, class1
FROM custody_records WHERE crime1 IS DISTINCT FROM 'NO CRIME RECORD AVAIL'
