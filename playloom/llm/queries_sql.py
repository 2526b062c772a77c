"""DuckDB reference SQL for the corpus queries that have an exact expected result."""

_WORDS_CTE = r"""
words AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
)"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(w), 13) AS n,
           unnest([array_to_string(w[i:i + 12], ' ') FOR i IN generate_series(1, greatest(len(w) - 12, 1))]) AS run
    FROM words WHERE is_item AND len(w) > 0
), runs AS (
    SELECT id AS doc_id, unnest(generate_series(1, len(w) - n + 1)) AS place,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN generate_series(1, len(w) - n + 1)]) AS run
    FROM words JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(w), false) AS contaminated
FROM words LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""

EXACT_REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE}, runs AS (
    SELECT doc_id, unnest(range(len(w) - 49)) AS place,
           unnest([md5(array_to_string(w[i + 1:i + 50], ' ')) FOR i IN range(len(w) - 49)]) AS run
    FROM words
), shared AS (
    SELECT doc_id, place, doc_id = min(doc_id) OVER same AS kept FROM runs
    WINDOW same AS (PARTITION BY run) QUALIFY min(doc_id) OVER same < max(doc_id) OVER same
), marked AS (
    SELECT *, coalesce(place - lag(place) OVER (PARTITION BY doc_id, kept ORDER BY place) > 50, true) AS opens
    FROM shared
)
SELECT doc_id, kept, min(place) AS start_word, max(place) + 50 AS end_word
FROM (SELECT *, count_if(opens) OVER (PARTITION BY doc_id, kept ORDER BY place) AS passage FROM marked)
GROUP BY doc_id, kept, passage
"""
