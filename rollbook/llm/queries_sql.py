"""DuckDB SQL for the rule-based parts of the corpus queries, excluding anything that needs a trained model."""

LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text AS two, two || ' ' || lead(word, 2) OVER text AS three
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place, CASE
        WHEN two = 'cc by' THEN 'cc-by'
        WHEN three = 'general public license' THEN 'gpl'
        WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT *, if(refers_to IS NULL, 'response', 'revisit') AS record_type FROM resolved
"""

RULED_URLS = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

TEXT_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps (step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached (doc_id, one) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(one) AS component_id
FROM reached GROUP BY doc_id
"""

SPELLING_VARIANTS = rf"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[A-Za-zÀ-ÿ]+')) AS word FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), shortened AS (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (rest, place) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened
), judged AS (
    SELECT own.word, own.n, count(near.word) AS n_near, if(max(near.n) >= 5 * own.n, max(near.n), NULL) AS form_n,
        if(form_n IS NULL, NULL, first(near.word ORDER BY near.n DESC NULLS LAST, near.word)) AS form
    FROM words own LEFT JOIN pairs USING (word) LEFT JOIN words near ON near.word = other GROUP BY own.word, own.n
), roots (word, root) AS (
    SELECT word, word FROM judged WHERE form IS NULL
    UNION ALL SELECT judged.word, root FROM judged JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM judged JOIN roots USING (word)
"""
