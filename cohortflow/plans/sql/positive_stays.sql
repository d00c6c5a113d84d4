SELECT record_id, source_year, los_days FROM interpreted WHERE los_days > 0
