"""DuckDB reference SQL used in tests to verify the results of :mod:`flowloom.llm.queries`."""

QUALITY_RULES_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT doc_id, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           regexp_replace(trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '),
                          '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
hosts AS (SELECT source, count(DISTINCT doc_id) AS documents FROM lines GROUP BY source),
judged_lines AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, normalised)
                    > greatest(4, 0.01 * documents) AS removed
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines,
           count(*) FILTER (removed) AS removed_lines, sum(words) FILTER (removed) AS removed_words
    FROM judged_lines GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS w
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE w IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1
),
repeat_counts AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(dup_lines, 0) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeat_counts USING (doc_id)
"""
