SELECT *, NULL::BIGINT AS update_id FROM custody_records ANTI JOIN record_updates USING (record_id)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, arrived_at) FROM record_updates
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND op <> 'delete'
