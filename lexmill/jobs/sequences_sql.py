"""DuckDB SQL equivalents of the sequence jobs that do not depend on random ordering."""

from lexmill.jobs.inputs_sql import (
    QUESTION_WORDS,
    WORD_INDEX,
    WORDS_AND_PUNCTUATION,
    unnest_with_position,
)

BUILD_VOCABULARY = f"SELECT * FROM {WORD_INDEX}"

PADDED_SEQUENCES = f"""
WITH encoded AS (
    SELECT qid, list(term_id ORDER BY position) AS all_ids
    FROM {QUESTION_WORDS} JOIN {WORD_INDEX} USING (term) GROUP BY qid
)
SELECT qid, coalesce(len(all_ids), 0)::INT AS n_ids,
    list_concat([0 FOR i IN range(80 - n_ids)], coalesce(all_ids[:80], [])) AS ids
FROM questions LEFT JOIN encoded USING (qid)
"""

ENCODE_DECODE_SEQUENCES = f"""
WITH tokens AS (
    SELECT qid, target, {unnest_with_position(f"regexp_extract_all(question_text, {WORDS_AND_PUNCTUATION})", "token")} FROM questions
), vocabulary AS (
    SELECT token, (1 + row_number() OVER (ORDER BY count(*) DESC, token))::INT AS id
    FROM tokens WHERE target IN (0, 1) GROUP BY token QUALIFY id < 120002
), encoded AS (
    SELECT qid, list(coalesce(id, 0) ORDER BY position) AS ids,
        string_agg(if(id IS NULL, 'UNK', token), ' ' ORDER BY position) AS decoded
    FROM tokens LEFT JOIN vocabulary USING (token) GROUP BY qid
)
SELECT qid, if(question_text IS NULL, NULL, coalesce(ids, [])) AS ids,
    if(question_text IS NULL, NULL, coalesce(decoded, '')) AS decoded
FROM questions LEFT JOIN encoded USING (qid)
"""
