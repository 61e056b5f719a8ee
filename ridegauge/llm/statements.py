"""DuckDB reference queries for selected corpus jobs, over ``documents`` and ``benchmark``.

The queries compare full strings where the jobs use hashes and sketches, so they provide an
independent check of the results.
"""

COMMON_LINE_REMOVALS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20
        AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 3
        AND doc_id < max(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
    )
), windows AS (
    SELECT item_id, width,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, least(len(words), 13) AS width FROM worded WHERE doc_id IS NULL)
    WHERE width > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM runs JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""

QUALITY_VERDICTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, string_split(body, chr(10)) AS parts,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
        regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS key
    FROM (SELECT doc_id, source, unnest(parts) AS line FROM worded)
    WHERE len(line_words) > 0
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
        count(*) FILTER (holders > 10) AS lines_lost,
        sum(len(line_words)) FILTER (holders > 10) AS words_lost
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, key) AS holders FROM lines)
    GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
            unnest([words[i : i + 4] FOR i IN range(1, len(words) - 3)]) AS run
        FROM worded
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word FROM repeated_windows)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        coalesce(lines_lost, 0) AS n_removed_lines,
        coalesce(words_lost, 0)::BIGINT AS n_removed_words,
        n_removed_words > 0 AND (
            n_words - n_removed_words < 10 OR 100 * (n_words - n_removed_words) < 30 * n_words
        ) AS depleted
    FROM worded LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, n_removed_lines, n_removed_words, depleted
FROM measured
"""
