"""DuckDB reference queries that the tests use to verify the text jobs."""

WORD_CTES = r"""
split_lines AS (
    SELECT book_id, line_no, regexp_split_to_array(value, '[ \r\n]') AS pieces FROM book_lines
), tokens AS (
    SELECT book_id, line_no, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM split_lines
), words AS (
    SELECT *, regexp_extract(lower(token), '^[a-z]+') AS word FROM tokens WHERE word <> ''
), book_counts AS (
    SELECT book_id, word, count(*) AS count FROM words GROUP BY ALL
)"""

WORD_COUNTS = (
    f"WITH {WORD_CTES} SELECT word, count(*) AS count FROM words GROUP BY word"
)

WORD_FREQUENCY = f"{WORD_COUNTS} ORDER BY count DESC, word LIMIT 10"

TEXT_SCAN = r"""
SELECT unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS value FROM documents
"""

TOP_WORDS_PER_BOOK = f"""
WITH {WORD_CTES}
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY count DESC, word)::INT AS position,
       word, count
FROM book_counts
QUALIFY position <= 10
"""

UNICODE_WORD_FREQUENCY = r"""
WITH tokens AS (
    SELECT lang, unnest(regexp_split_to_array(text, '[ \r\n]')) AS token FROM documents
), counts AS (
    SELECT lang, regexp_extract(lower(token), '^[\p{L}\p{M}]+') AS word, count(*) AS count
    FROM tokens WHERE word <> '' GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count DESC, word)::INT AS position,
       word, count
FROM counts
QUALIFY position <= 10
"""

WORD_PAIR_FREQUENCY = f"""
WITH {WORD_CTES}, pairs AS (
    SELECT word AS first_word,
           lead(word) OVER (PARTITION BY book_id ORDER BY line_no, place) AS second_word
    FROM words
)
SELECT first_word, second_word, count(*) AS count
FROM pairs WHERE second_word IS NOT NULL
GROUP BY ALL ORDER BY count DESC, first_word, second_word LIMIT 100
"""

VOCABULARY_TABLE = f"""
WITH {WORD_CTES}, counts AS (
    SELECT word, count(*) AS count, count(DISTINCT book_id) AS books FROM words GROUP BY word
)
SELECT word, count, books, row_number() OVER ranked AS position,
       sum(count) OVER ranked / sum(count) OVER () AS coverage
FROM counts
WINDOW ranked AS (ORDER BY count DESC, word)
"""

BOOK_VOCABULARY_SUMMARY = f"""
WITH {WORD_CTES}, spread AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS books FROM book_counts
)
SELECT book_id, count(*) AS lines,
       (SELECT count(*) FROM tokens t WHERE t.book_id = b.book_id AND token <> '') AS tokens,
       (SELECT count(*) FROM words w WHERE w.book_id = b.book_id) AS words,
       (SELECT count(*) FROM spread s WHERE s.book_id = b.book_id) AS distinct_words,
       (SELECT count(*) FROM spread s WHERE s.book_id = b.book_id AND count = 1) AS once_words,
       (SELECT count(*) FROM spread s WHERE s.book_id = b.book_id AND books = 1) AS own_words
FROM book_lines b GROUP BY book_id
"""

DISTINCTIVE_WORDS = f"""
WITH {WORD_CTES}, scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS books,
           count * ln(count(DISTINCT book_id) OVER () / books) AS score
    FROM book_counts
)
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word)::INT
           AS position,
       word, count, books, score
FROM scored
QUALIFY position <= 5
"""

WORD_RULE_LOSSES = rf"""
WITH {WORD_CTES}
SELECT lower(token) AS token, nullif(regexp_extract(lower(token), '^[a-z]+'), '') AS word,
       count(*) AS count,
       regexp_matches(regexp_replace(lower(token), '^[a-z]+', ''), '\p{{L}}') AS loses_letters
FROM tokens WHERE lower(token) <> regexp_extract(lower(token), '^[a-z]+')
GROUP BY 1, 2, 4
"""
