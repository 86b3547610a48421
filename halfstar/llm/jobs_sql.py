"""DuckDB reference queries for the parts of :mod:`halfstar.llm.jobs` that SQL can express. Tests compare the two."""

_WORDS_CTE = r"""
texts AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text FROM documents),
worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts)
"""
_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# The columns of line_quality that don't depend on the quality rules.
WORD_MEASURES = rf"""
WITH {_WORDS_CTE},
starts AS (SELECT doc, words, unnest(range(1, len(words) - 1)) AS start FROM worded),
repeats AS (SELECT doc, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc, words[start : start + 2]) > 1),
covered AS (SELECT doc, count(DISTINCT start + step) AS n FROM repeats, range(3) AS steps(step) GROUP BY doc),
lines AS (SELECT doc, unnest(string_split(text, chr(10))) AS line FROM texts),
again AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(again.n, 0) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc) LEFT JOIN again USING (doc)
"""

REPEATED_PHRASES = f"""
WITH {_WORDS_CTE},
starts AS (SELECT doc, words, unnest(range(1, len(words) - 33)) AS start FROM worded),
windows AS (SELECT doc, start, array_to_string(words[start : start + 34], ' ') AS phrase FROM starts),
repeats AS (SELECT doc, start FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT DISTINCT doc, start + step AS place FROM repeats, range(35) AS steps(step)),
places AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
kept AS (
    SELECT doc, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM places ANTI JOIN removed USING (doc, place) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc)
"""

BENCHMARK_OVERLAP = f"""
WITH worded AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_NORMALISED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
),
item_starts AS (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0),
phrases AS (SELECT DISTINCT item, array_to_string(words[start : start + size - 1], ' ') AS phrase FROM item_starts),
starts AS (
    SELECT doc, words, size, unnest(range(1, len(words) - size + 2)) AS start
    FROM worded, (SELECT DISTINCT size FROM item_starts)
),
hits AS (
    SELECT doc, item, unnest(range(start, start + size)) AS place
    FROM starts JOIN phrases ON phrase = array_to_string(words[start : start + size - 1], ' ')
),
found AS (SELECT doc, count(DISTINCT place) AS n, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc)
"""

# The columns of language_model_scores that don't depend on the neural network.
UNIGRAM_SCORES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, held_out,
        regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') || [' end'] AS words
    FROM documents
),
tokens AS (SELECT doc, doc_id, held_out, unnest(words) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc, doc_id, held_out, n
"""
