WITH slots AS (
    SELECT row_no, unnest([crime1, crime2, crime3, crime4]) AS crime,
        unnest([class1, class2, class3, class4]) AS class
    FROM (SELECT *, row_number() OVER () AS row_no FROM custody_records)
), charges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY charge) AS holders
    FROM (
        SELECT DISTINCT row_no, crime || '|' || class AS charge
        FROM slots WHERE crime <> '' AND class <> ''
    )
)
SELECT a.charge AS charge_a, b.charge AS charge_b, count(*) AS together,
    a.holders AS rows_a, b.holders AS rows_b,
    count(*) * (SELECT count(DISTINCT row_no) FROM charges) / (a.holders * b.holders) AS lift
FROM charges a JOIN charges b ON a.row_no = b.row_no AND a.charge < b.charge
GROUP BY a.charge, b.charge, a.holders, b.holders
