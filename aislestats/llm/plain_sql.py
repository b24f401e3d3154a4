"""DuckDB SQL reference implementations of selected corpus jobs. Not designed to scale."""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc, doc_id, place, word,
        list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
            AS run
    FROM words
), starts AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs
), judged AS (
    SELECT doc, place, word,
        bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) IS TRUE AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id
"""

_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), "
    r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark
), phrases AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))]
    ) AS phrase
    FROM items WHERE len(words) > 0
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT doc, place,
        list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
            AS run
    FROM words
), runs AS (
    SELECT doc, place, size, array_to_string(run[1:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM phrases)
), hits AS (
    SELECT doc, item_id, unnest(range(place, place + size)) AS place
    FROM runs JOIN phrases USING (size, phrase)
), found AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, found.doc IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc)
"""

COMMON_LINES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, md5(coalesce(text, '')) AS digest,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT doc, doc_id, digest, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM texts
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER_ARGS}
    ) AS key
    FROM lines
), judged AS (
    SELECT *,
        key != '' AND count(DISTINCT (doc_id, digest)) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc, doc_id
"""
