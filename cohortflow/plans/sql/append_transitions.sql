SELECT 'returns' AS schedule, * FROM result_of(transitions)
UNION ALL SELECT 'absorbing', * FROM result_of(transitions_absorbing)
