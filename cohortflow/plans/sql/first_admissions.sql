SELECT record_id, source_year, admitted FROM interpreted WHERE admitted = last_received
