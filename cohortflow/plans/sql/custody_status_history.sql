WITH moments AS (
    SELECT record_id, changed_at,
        CASE WHEN op <> 'delete' THEN coalesce(custody_status, '') END AS state
    FROM record_updates
    QUALIFY row_number() OVER (PARTITION BY record_id, changed_at ORDER BY update_id DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY changed_at)
        - row_number() OVER (PARTITION BY record_id, state ORDER BY changed_at) AS island
    FROM moments
)
SELECT record_id, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY record_id ORDER BY min(changed_at)) AS valid_to,
    state AS custody_status, count(*) AS updates
FROM islands GROUP BY record_id, state, island
