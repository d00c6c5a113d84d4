SELECT record_id, source_year, admitted, time_step FROM stays
