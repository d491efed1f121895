"""DuckDB SQL equivalents of selected ``llm.queries``, run against a view named ``documents``."""

EXACT_DUPLICATE_GROUPS = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents
    )
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           row_number() OVER (same ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
    FROM normalised WINDOW same AS (PARTITION BY text)"""

REPEATED_WORDS_REMOVED = r"""
    WITH words AS (
        SELECT doc_id, generate_subscripts(list, 1) AS word_no, unnest(list) AS word
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
    ),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
        FROM words WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY passage ORDER BY doc_id, word_no) AS turn
        FROM windows
    ),
    judged AS (
        SELECT doc_id, word_no, word, bool_or(is_whole AND turn > 1) OVER (
            PARTITION BY doc_id ORDER BY word_no ROWS 19 PRECEDING) AS is_removed
        FROM ranked
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT is_removed), ''))
           AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
