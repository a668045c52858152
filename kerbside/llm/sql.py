"""DuckDB SQL reference implementations of two reports, used to cross-check the Spark code."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS place, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT kind, id, place, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS first
    FROM split
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY place ORDER BY first ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), item_windows AS (
    SELECT id::VARCHAR AS item, len(ahead) AS width, ahead AS phrase
    FROM windows WHERE kind = 'item' AND len(ahead) = least(total, 13)
), document_windows AS (
    SELECT place, first, width, ahead[1 : width] AS phrase
    FROM windows, (SELECT DISTINCT width FROM item_windows) WHERE kind = 'document'
), hit_words AS (
    SELECT place, item, unnest(range(first, first + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase, width)
), hits AS (
    SELECT place, count(DISTINCT word) AS hit, count(DISTINCT item) AS found,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(found, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (place) WHERE kind = 'document'
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS place,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT place, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM split
), windows AS (
    SELECT *, CASE WHEN i + 34 <= total THEN string_agg(word, ' ') OVER (
        PARTITION BY place ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS phrase
    FROM words
), counted AS (
    SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY place ORDER BY i ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM counted
), thinned AS (
    SELECT place, count(*) FILTER (removed) AS lost,
        string_agg(word, ' ' ORDER BY i) FILTER (NOT removed) AS kept
    FROM judged GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(lost, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN thinned USING (place)
"""
