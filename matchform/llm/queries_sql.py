"""DuckDB SQL equivalents of the corpus queries, excluding outputs that depend on a fitted model."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _ASCII_LOWER.format("coalesce(text, '')")

EXACT_DUPLICATES = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(body) AS text_sha256
FROM bodies
WINDOW ranked AS (PARTITION BY body ORDER BY characters DESC, doc_id NULLS LAST)
"""

LICENSE_PHRASES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), places AS (
    SELECT doc, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER next = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER next = 'public'
                     AND lead(word, 2) OVER next = 'license' THEN 'gpl' END AS label
    FROM words WINDOW next AS (PARTITION BY doc ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc) GROUP BY doc, doc_id
"""

UNIGRAM_SCORES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           list_append(regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM documents
), tokens AS (
    SELECT doc, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc, doc_id, held_out, n
"""

URL_RULINGS = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS p
    FROM pages
)
SELECT page_id, {_ASCII_LOWER.format("p.host")} AS host, p.path AS path,
       CASE WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
FROM parts
"""
