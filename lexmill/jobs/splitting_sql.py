"""DuckDB SQL reference queries for the splitting jobs that do not use randomness."""

from lexmill.jobs.inputs_sql import LABELLED_QUESTIONS, POSTS, WORDS_AND_PUNCTUATION

BALANCE_CLASSES = f"""
SELECT qid, target, row_number() OVER (PARTITION BY target ORDER BY row_no) AS class_rank, question_text
FROM {LABELLED_QUESTIONS}
QUALIFY class_rank <= (SELECT min(n) FROM (SELECT count(*) AS n FROM {LABELLED_QUESTIONS} GROUP BY target))
"""

LENGTH_BUCKETS = f"""
WITH lengths AS (
    SELECT qid, row_no, coalesce(len(regexp_extract_all(question_text, {WORDS_AND_PUNCTUATION})), 0)::INT AS n_tokens
    FROM {LABELLED_QUESTIONS}
), batches AS (
    SELECT qid, n_tokens, (row_number() OVER (ORDER BY n_tokens, row_no) - 1) // 512 AS batch_no FROM lengths
)
SELECT *, max(n_tokens) OVER (PARTITION BY batch_no) AS padded_length FROM batches
"""

LABEL_INDEX_WEIGHTS = f"""
WITH counts AS (
    SELECT 'target' AS task, target::VARCHAR AS label, count(*) AS n FROM {LABELLED_QUESTIONS} GROUP BY target
    UNION ALL SELECT 'author', username, count(*) FROM {POSTS} WHERE username IS NOT NULL GROUP BY username
)
SELECT *, row_number() OVER (PARTITION BY task ORDER BY n DESC, label) - 1 AS label_index,
    sum(n) OVER (PARTITION BY task) / (count(*) OVER (PARTITION BY task) * n) AS weight
FROM counts
"""
