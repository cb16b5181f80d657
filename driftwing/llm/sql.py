"""DuckDB statements for the parts of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TEXT_COUNTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) AS copies
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM split)),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE copies > 1)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# `documents` must have a `held_out` column. The end token is a space, which no word can contain.
WORD_FREQUENCY_SCORES = f"""
WITH lowered AS (
    SELECT doc_id, held_out,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5)::DOUBLE
                 / (SELECT coalesce(sum(n), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

ARCHIVED_RECORDS = """
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id = holder, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
      FROM pages)
"""
