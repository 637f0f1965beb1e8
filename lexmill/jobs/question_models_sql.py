"""DuckDB SQL equivalent of batch scoring with the ``term_weights`` word list."""

from lexmill.jobs.inputs_sql import LONG_WORDS, word_list_sql

BATCH_SCORE_QUESTIONS = f"""
WITH terms AS (
    SELECT qid, unnest(['<bias>'] || words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM (SELECT qid, regexp_extract_all(lower(coalesce(question_text, '')), {LONG_WORDS}) AS words FROM questions)
)
SELECT qid, 1 / (1 + exp(-sum(mapped::DOUBLE))) AS probability, (probability > 0.35)::INT AS prediction
FROM terms LEFT JOIN {word_list_sql("term_weights")} USING (term) GROUP BY qid
"""
