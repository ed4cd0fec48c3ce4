"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

_WHITESPACE_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i:i + n - 1], ' ')
                               FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items WHERE n > 0),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
doc_windows AS (
    SELECT doc, start, array_to_string(ahead[1:n], ' ') AS passage
    FROM (SELECT doc, start, list(word) OVER (
              PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
          FROM words)
    JOIN (SELECT DISTINCT n FROM item_windows) ON n <= len(ahead)),
hits AS (
    SELECT doc, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM doc_windows JOIN item_windows USING (passage))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
"""

REPEATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS again FROM windows),
marked AS (
    SELECT doc, place, word,
           bool_or(again) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed,
           NOT coalesce(bool_or(again) OVER (PARTITION BY doc ORDER BY place
               ROWS BETWEEN 35 PRECEDING AND 1 PRECEDING), false) AND again AS opens_span
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256,
       count(*) FILTER (opens_span) AS n_spans
FROM (SELECT doc, doc_id FROM docs) LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id
"""
