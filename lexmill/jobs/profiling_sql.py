"""DuckDB SQL equivalents of the exact profiling jobs."""

from lexmill.jobs.inputs_sql import NON_WHITESPACE_RUNS, VECTORS, plain_words

CORPUS_PROFILE = f"""
WITH texts AS (
    SELECT *, regexp_extract_all(text, {NON_WHITESPACE_RUNS}) AS tokens FROM (
        SELECT 'raw' AS stage, question_text AS text FROM questions
        UNION ALL SELECT 'cleaned', {plain_words("question_text")} FROM questions
    )
), characters AS (
    SELECT stage, count(DISTINCT c) AS distinct_chars
    FROM (SELECT stage, unnest(regexp_extract_all(text, '(?s).')) AS c FROM texts) GROUP BY stage
), vocabulary AS (
    SELECT stage, count(DISTINCT token) AS distinct_tokens
    FROM (SELECT stage, unnest(tokens) AS token FROM texts) GROUP BY stage
)
SELECT stage, count(*) AS n_rows, count(*) - count(text) AS n_null, sum(length(text))::BIGINT AS n_chars,
    distinct_chars, sum(len(tokens))::BIGINT AS n_tokens, distinct_tokens, avg(len(tokens)) AS mean_tokens,
    quantile_disc(len(tokens), 0.99)::INT AS p99_tokens, max(len(tokens))::INT AS max_tokens
FROM texts JOIN characters USING (stage) JOIN vocabulary USING (stage)
GROUP BY ALL
"""

VOCABULARY_COVERAGE = f"""
SELECT word, count(*) FILTER (target IN (0, 1)) AS n_labelled, count(*) - n_labelled AS n_unlabelled,
    word IN (SELECT word FROM {VECTORS}) AS known
FROM (SELECT target, unnest(regexp_extract_all(question_text, {NON_WHITESPACE_RUNS})) AS word FROM questions)
GROUP BY word
"""
