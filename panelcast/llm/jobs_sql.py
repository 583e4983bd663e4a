"""DuckDB SQL reference implementations of the two deduplication jobs."""

_WORDS_SQL = r"coalesce(regexp_extract_all({text}, '[^\x20\x09-\x0D]+'), [])"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS n_words
    FROM (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS own FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (own ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS sequence
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY 1
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, len(shingles) AS n_shingles, shingles
    FROM (SELECT doc_id, list_distinct([array_to_string(own[i + 1:i + 3], ' ')
                                        FOR i IN range(greatest(len(own) - 2, sign(len(own))))]) AS shingles
          FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS own FROM documents))),
members AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY 1, 2, a.n_shingles, b.n_shingles HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2
"""
