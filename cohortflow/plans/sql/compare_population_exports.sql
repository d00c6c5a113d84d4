WITH steps AS (
    SELECT export_id, lag(export_id) OVER (ORDER BY export_id) AS previous_export_id
    FROM (SELECT DISTINCT export_id FROM saved_populations)
    QUALIFY previous_export_id IS NOT NULL
), earlier AS (
    SELECT steps.*, crime_type, total_population AS count_before
    FROM steps JOIN saved_populations p ON p.export_id = previous_export_id
), later AS (
    SELECT steps.*, crime_type, total_population AS count_after
    FROM steps JOIN saved_populations USING (export_id)
)
SELECT export_id, crime_type, previous_export_id,
    CASE WHEN count_before IS NULL THEN 'added' WHEN count_after IS NULL THEN 'removed'
         ELSE 'changed' END AS kind,
    count_before, count_after, coalesce(count_after, 0) - coalesce(count_before, 0) AS difference
FROM earlier FULL JOIN later USING (export_id, previous_export_id, crime_type)
WHERE count_before IS DISTINCT FROM count_after
