SELECT record_id, source_year, outcome AS reason FROM interpreted WHERE outcome <> 'stay'
