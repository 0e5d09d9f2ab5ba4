"""DuckDB reference SQL for the corpus queries that can be fully expressed in SQL."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT text_no, place, word, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), uncovered AS (
    SELECT text_no, place, word FROM starts
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY text_no ORDER BY place ROWS 34 PRECEDING)
), kept AS (
    SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM uncovered GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (text_no)
"""
