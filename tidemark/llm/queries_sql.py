"""Brute-force DuckDB SQL reference queries for the Jaccard join and decontamination."""

import string

_FOLDED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

JACCARD_JOIN = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_SPACED_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 4, 1) + 1)
    ]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other),
components AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL)
SELECT doc_id, n AS n_shingles, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM sizes JOIN components USING (doc_id)
"""

DECONTAMINATION = f"""
WITH
items AS (SELECT CAST(item_id AS varchar) AS item_id, {_ALPHANUMERIC_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 10) AS width, unnest([
        array_to_string(w[i : i + 9], ' ') FOR i IN range(1, greatest(len(w) - 9, 1) + 1)
    ]) AS phrase
    FROM items WHERE len(w) > 0),
words AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
phrases AS (
    SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS first_word, unnest([
        array_to_string(w[i : i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)
    ]) AS phrase
    FROM words, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM phrases JOIN windows USING (width, phrase))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
