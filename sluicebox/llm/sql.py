"""DuckDB queries for the parts of the corpus results that can be expressed in SQL."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"

QUALITY_COUNTS = f"""
WITH split AS (
    SELECT doc_id, body, regexp_extract_all(body, '{_WORD}') AS words,
           [it FOR it IN string_split(body, chr(10)) IF regexp_matches(it, '{_WORD}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
),
triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[at_word:at_word + 2] FOR at_word IN range(1, len(words) - 1)]) AS triple
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
         range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWER}, '{_WORD}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS near, b.doc_id AS far FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, far FROM reach JOIN links ON near = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
"""

EXACT_NOTICES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
notices(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']),
           ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
),
places AS (
    SELECT doc_id, label,
           unnest([n FOR n IN range(len(words)) IF words[n + 1:n + len(phrase)] = phrase]) AS place
    FROM split JOIN notices ON list_has_all(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(words)
"""
