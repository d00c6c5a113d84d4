-- A spell begins on each admission day that no earlier stay of the person reaches.
WITH periods AS (
    SELECT DISTINCT person_id, record_id, admitted, end_date FROM stays WHERE person_id IS NOT NULL
), openings AS (
    SELECT DISTINCT person_id, admitted AS spell_start FROM periods p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods q
        WHERE q.person_id = p.person_id AND q.admitted < p.admitted AND q.end_date >= p.admitted
    )
), spells AS (
    SELECT p.person_id, spell_start, max(end_date) AS spell_end,
        count(DISTINCT record_id) AS records
    FROM periods p ASOF JOIN openings o ON p.person_id = o.person_id AND admitted >= spell_start
    GROUP BY ALL
)
SELECT person_id, (row_number() OVER life)::INT AS spell_no, spell_start, spell_end, records,
    (spell_start - lag(spell_end) OVER life)::INT AS days_free_before
FROM spells WINDOW life AS (PARTITION BY person_id ORDER BY spell_start)
