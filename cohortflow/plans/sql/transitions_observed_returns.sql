SELECT t.* REPLACE (
    CASE WHEN compartment <> 'release' OR releases IS NULL THEN total_population
         WHEN outflow_to = 'release_full' THEN share_none
         ELSE [share_12, share_24, share_36][compartment_duration // 12] END AS total_population
)
FROM result_of(transitions) t
LEFT JOIN result_of(observed_return_schedule)
    ON crime_class = string_split(crime_type, '|')[-1] AND releases >= 100
