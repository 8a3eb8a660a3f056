"""DuckDB reference SQL for the corpus queries it can express, based on their specs rather than their algorithms."""

_TEXTS_CTE = r"""
texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

EXACT_DUPLICATES = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, digest AS text_sha256
FROM digests WINDOW copies AS (PARTITION BY digest)
"""

QUALITY_VERDICTS = rf"""
WITH {_TEXTS_CTE},
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal) AS with_line,
           count(DISTINCT content) OVER (PARTITION BY source) AS of_host
    FROM lines
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (removed) AS n_removed_lines,
           sum(len(normal)) FILTER (removed) AS n_removed_words
    FROM (SELECT *, with_line > 10 AND (len(normal) > 3 OR with_line > 0.02 * of_host) AS removed FROM counted)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= 25 AND 100 * n_removed_words <= 70 * n_words AS kept,
       n_removed_lines, n_removed_words
FROM measured
"""
