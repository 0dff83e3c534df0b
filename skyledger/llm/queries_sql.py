"""DuckDB reference SQL for the exact corpus reports. Assumes ids are unique and non-null."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark),
windows AS (
    SELECT item, place AS item_place, words[place:place + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)
),
texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
occurrences AS (
    SELECT doc_id, item, place, place - item_place AS shift, len(phrase) AS width
    FROM (SELECT doc_id, place, words[:width] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS width FROM windows)
          WHERE len(words) >= width)
    JOIN windows USING (phrase)
),
matches AS (
    SELECT doc_id, count(*) + width - 1 AS length
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, item, shift ORDER BY place) AS run FROM occurrences)
    GROUP BY doc_id, item, shift, run, width
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated,
    coalesce((SELECT max(length) FROM matches WHERE matches.doc_id = texts.doc_id), 0) AS longest_match
FROM texts LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS octets FROM documents),
strings AS (
    SELECT *, string_agg(octet, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS string
    FROM (SELECT doc_id, unnest(octets) AS octet, generate_subscripts(octets, 1) AS place FROM texts)
),
judged AS (
    SELECT doc_id, place, octet, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
),
cut AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed, count(*) FILTER (removed AND NOT continues) AS n_spans,
        string_agg(octet, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues FROM covered)
    GROUP BY doc_id
)
SELECT doc_id, len(octets) AS n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN cut USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
),
degrees AS (SELECT a AS doc_id, count(*) AS degree FROM links WHERE a <> b GROUP BY a),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, coalesce(degree, 0) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id)
GROUP BY ALL
"""
