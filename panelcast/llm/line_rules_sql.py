"""DuckDB SQL reference implementation of the default line rules, used to test their output."""

LINE_RULE_VERDICTS_SQL = r"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS MATERIALIZED (
    SELECT doc, source, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT doc, source, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE len(line_words) > 0
), texts AS (
    SELECT DISTINCT source, list(DISTINCT normal ORDER BY normal) AS normals
    FROM docs LEFT JOIN (SELECT doc, normal FROM lines) USING (doc)
    GROUP BY doc, source
), sketched AS (
    SELECT source, normals, count(*) OVER (PARTITION BY source) AS host_texts,
           list_sort(list_distinct([(pair[1] * 1000000007 + pair[2]) % 2147483647
                                    FOR pair IN list_zip(hashes, hashes[2:])]))[:128] AS sketch
    FROM (SELECT *, [('0x' || left(md5(word), 8))::BIGINT
                     FOR word IN string_split(array_to_string(normals, ' '), ' ')] AS hashes
          FROM texts)
), recurring AS MATERIALIZED (
    SELECT *, len(string_split(normal, ' ')) >= 5 AS substantial,
           count(*) OVER (PARTITION BY source, normal) AS line_texts
    FROM (SELECT source, unnest(normals) AS normal, host_texts, sketch FROM sketched)
    QUALIFY line_texts > 4
), left_over AS (
    SELECT source, normal, sketch, 0 AS families FROM recurring WHERE substantial
    UNION ALL
    SELECT source, normal, sketch, families + 1
    FROM (SELECT *, min(sketch) OVER (PARTITION BY source, normal) AS founder
          FROM left_over WHERE families < 4)
    WHERE 100 * len(list_intersect(sketch, founder)) < 75 * len(list_distinct(sketch || founder))
), boilerplate AS (
    SELECT source, normal FROM left_over WHERE families = 4
    UNION
    SELECT source, normal FROM recurring WHERE NOT substantial AND line_texts > 0.01 * host_texts
), by_line AS (
    SELECT doc, count(*) - count(DISTINCT line) AS dup_lines, count(b.normal) AS removed_lines,
           sum(len(line_words)) FILTER (b.normal IS NOT NULL) AS removed_words
    FROM lines l LEFT JOIN boilerplate b
      ON l.source IS NOT DISTINCT FROM b.source AND l.normal = b.normal
    GROUP BY doc
), numbered AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM numbered
    WINDOW w AS (PARTITION BY doc ORDER BY place)
), by_window AS (
    SELECT doc, count(DISTINCT covered) AS repeat_words
    FROM (SELECT doc, unnest([place, place + 1, place + 2]) AS covered
          FROM windows SEMI JOIN (SELECT doc, three FROM windows GROUP BY ALL HAVING count(*) > 1)
          USING (doc, three))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(dup_lines, 0) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       coalesce(removed_lines, 0) AS n_removed_lines,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept
FROM docs LEFT JOIN by_line USING (doc) LEFT JOIN by_window USING (doc)
"""
