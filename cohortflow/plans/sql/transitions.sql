SELECT * FROM result_of(as_transitions) UNION ALL SELECT * FROM result_of(schedule_per_offence)
