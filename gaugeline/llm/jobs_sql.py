"""DuckDB reference queries for the model-independent outputs of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
lowered AS (SELECT doc_id, {_ASCII_LOWER_SQL.format("text")} AS text FROM documents),
words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM lowered),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
    )) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BASE_QUALITY = rf"""
WITH words AS (SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS i, unnest(list_transform(
        range(1, len(w) - 3), lambda j: concat_ws(' ', w[j], w[j + 1], w[j + 2], w[j + 3], w[j + 4])
    )) AS five FROM words),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + k) AS n FROM repeated, range(5) t(k) GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(
        string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines FROM words)
SELECT doc_id, len(w) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

LISTED_URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
    SELECT page_id,
        {_ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
