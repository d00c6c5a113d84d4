SELECT record_id, source_year, projected_text FROM resolved
