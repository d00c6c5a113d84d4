"""DuckDB statements of what some corpus queries return, written independently of their methods.

They say the result in the plainest terms, with no regard for scale, and the tests compare each
query with its statement. The tables must be registered under their own names, with unique ids.
"""

URL_VERDICTS_SQL = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_COPY_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:], words[3:])[
        :greatest(len(words) - 2, 1)
    ]) AS shingle
    FROM worded
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY ALL
), intersections AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a_id, b_id
    FROM intersections JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b_id FROM reached JOIN links ON other_id = a_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || five)::INT + 1]
        FOR five IN regexp_extract_all(bits, '.{5}')
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM payloads
"""
