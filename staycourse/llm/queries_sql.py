"""DuckDB reference SQL for the exact deduplication queries, matching on text instead of hashes."""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM split WHERE text <> ''
), filled AS (
    SELECT doc_id, place, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, place AS first_line, lead(place, 2) OVER in_order AS last_line,
           [content, lead(content, 1) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM filled WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY last_line IS NOT NULL
), later AS (
    SELECT * FROM windows
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS place, true AS gone
    FROM later
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text,
       count(line) AS n_lines, count(gone) AS n_removed
FROM split LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

DEDUPLICATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS content
    FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), later AS (
    SELECT doc_id, place AS first_word FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 20)) AS place, true AS gone
    FROM later
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM split LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
