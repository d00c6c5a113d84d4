-- The relations that the other statements share.
WITH resolved AS (
    SELECT *,
        CASE WHEN conditional_release_date = 'NONE' THEN earliest_release_date
             ELSE conditional_release_date END AS projected_text,
        coalesce(class1, '') AS k1, coalesce(class2, '') AS k2,
        coalesce(class3, '') AS k3, coalesce(class4, '') AS k4
    FROM custody_records
), parsed AS (
    SELECT *,
        as_date(date_received_original) AS admitted,
        as_date(date_received_current) AS last_received,
        as_date(latest_release_date) AS released_on,
        CASE WHEN projected_text = 'LIFE' THEN DATE '2222-02-22'
             ELSE as_date(projected_text) END AS projected,
        CASE WHEN k2 <> '' AND k3 <> '' AND k4 <> '' AND k4 < least(k1, k2, k3) THEN 4
             WHEN k2 <> '' AND k3 <> '' AND k3 < least(k1, k2) THEN 3
             WHEN k2 <> '' AND k2 < k1 THEN 2
             ELSE 1 END AS lead_slot
    FROM resolved
), interpreted AS (
    SELECT *,
        coalesce(released_on, projected) AS end_date,
        (end_date - admitted)::INT AS los_days,
        ((los_days * 12 + 364) // 365)::INT AS los_months,
        month_no(admitted) AS time_step,
        [k1, k2, k3, k4][lead_slot] AS crime_class,
        coalesce([crime1, crime2, crime3, crime4][lead_slot], '') AS lead_crime,
        lead_crime || '|' || crime_class AS crime_type,
        coalesce(custody_status = 'IN CUSTODY', false) AS held,
        CASE WHEN admitted IS NULL OR last_received IS NULL THEN 'no_receipt_date'
             WHEN admitted <> last_received THEN 'reentry'
             WHEN crime1 = 'NO CRIME RECORD AVAIL' THEN 'no_offence'
             WHEN end_date IS NULL THEN 'no_end_date'
             WHEN los_days = 0 THEN 'zero_stay'
             WHEN los_days < 0 THEN 'negative_stay'
             ELSE 'stay' END AS outcome
    FROM parsed
), stays AS (
    SELECT *, least(los_months, 360) AS capped_months, year(admitted)::INT AS admit_year
    FROM interpreted WHERE outcome = 'stay'
), observed_stays AS (
    SELECT *,
        coalesce(released_on <= DATE '2021-02-28', false) AS is_released,
        CASE WHEN is_released THEN los_days ELSE DATE '2021-02-28' - admitted END AS observed_days
    FROM stays WHERE admitted < DATE '2021-02-28'
)
