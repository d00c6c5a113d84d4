SELECT record_id, source_year,
    if(projected_text = 'LIFE', '2222-02-22', projected_text) AS projected_text
FROM resolved
