SELECT * FROM (
    SELECT record_id, source_year, unnest([
        CASE WHEN released_on < admitted THEN 'released_before_received' END,
        CASE WHEN last_received < admitted THEN 'current_before_original' END,
        CASE WHEN as_date(dob) > admitted THEN 'born_after_received' END,
        CASE WHEN held AND released_on > last_received THEN 'held_after_release' END,
        CASE WHEN custody_status IN ('RELEASED', 'DISCHARGED') AND released_on IS NULL
             THEN 'released_without_date' END,
        CASE WHEN if(min_sentence = 'LIFE', 1e9, term_days(min_sentence)) > term_days(max_sentence)
             THEN 'min_above_max' END,
        CASE WHEN (k3 <> '' AND k2 = '') OR (k4 <> '' AND '' IN (k2, k3)) THEN 'hidden_charge' END,
        CASE WHEN k1 = '' AND k2 || k3 || k4 <> '' THEN 'unclassed_lead' END
    ]) AS rule
    FROM interpreted
) WHERE rule IS NOT NULL
