"""DuckDB reference queries over ``documents``, used to test the SQL-expressible parts of the corpus jobs."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_NON_BLANK_LINES_SQL = r"""
SELECT doc_id, n, line, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
FROM (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
)
WHERE bare <> ''
"""

BASE_RULES_SQL = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL} AS words, coalesce(array_to_string(words, ''), '') AS letters FROM documents
), runs AS (
    SELECT doc_id, n, [word, lead(word) OVER in_order, lead(word, 2) OVER in_order] AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY n)
), repeats AS (
    SELECT doc_id, count(DISTINCT n + step) AS n_repeated
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_duplicates FROM ({_NON_BLANK_LINES_SQL}) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(letters) AS word_chars,
       len(regexp_extract_all(letters, '[#*$%&|<>]')) AS n_symbols, coalesce(n_duplicates, 0) AS n_dup_lines,
       coalesce(n_repeated, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN duplicates USING (doc_id)
"""

DEDUPLICATED_TEXTS_SQL = f"""
WITH windows AS (
    SELECT doc_id, n, lead(n, 2) OVER in_order AS last_n,
           [bare, lead(bare) OVER in_order, lead(bare, 2) OVER in_order] AS content
    FROM ({_NON_BLANK_LINES_SQL})
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY n)
), later AS (
    SELECT * FROM windows WHERE last_n IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, n) > 1
), cuts AS (
    SELECT doc_id, list_distinct(flatten(list(generate_series(n, last_n)))) AS cut FROM later GROUP BY doc_id
)
SELECT doc_id, coalesce(len(cut), 0) AS n_lines_removed,
       if(cut IS NULL, text, coalesce(array_to_string(kept, chr(10)), '')) AS text
FROM (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line, n: NOT list_contains(cut, n)) AS kept
    FROM documents LEFT JOIN cuts USING (doc_id)
)
"""
