"""DuckDB SQL reference queries for the embedding jobs that use no random sampling."""

from lexmill.jobs.inputs_sql import (
    VECTORS,
    WORDS,
    WORDS_AND_PUNCTUATION,
    unnest_with_position,
)

EMBED_TOKENS = f"""
SELECT sentence_id, position, token, word IS NOT NULL AS known,
    coalesce(vector, [0::FLOAT FOR i IN range(300)]) AS vector
FROM (SELECT sentence_id, {unnest_with_position("tokens", "token")} FROM tagged_sentences)
LEFT JOIN {VECTORS} ON word = token
"""

POOL_EMBEDDINGS = f"""
WITH weighted AS (
    SELECT word, vector::DOUBLE[] AS components,
        exp(tanh(list_dot_product(vector::DOUBLE[], [(i % 7 - 3) / 10 FOR i IN range(300)]))) AS weight
    FROM {VECTORS}
), by_component AS (
    SELECT qid, position, count(*) AS n, avg(x) AS mean, max(x) AS top, sum(weight * x) / sum(weight) AS attended
    FROM (
        SELECT qid, weight, {unnest_with_position("components", "x")}
        FROM (SELECT qid, unnest(regexp_extract_all(question_text, {WORDS_AND_PUNCTUATION})) AS word FROM questions)
        JOIN weighted USING (word)
    ) GROUP BY qid, position
), pooled AS (
    SELECT qid, max(n) AS n, list(mean ORDER BY position) AS means, list(top ORDER BY position) AS tops,
        list(attended ORDER BY position) AS attention
    FROM by_component GROUP BY qid
)
SELECT qid, coalesce(n, 0)::INT AS n_known, coalesce(means, zeros) AS mean_vector,
    coalesce(tops, zeros) AS max_vector, coalesce(attention, zeros) AS attention_vector
FROM (SELECT qid, [0::DOUBLE FOR i IN range(300)] AS zeros FROM questions) LEFT JOIN pooled USING (qid)
"""

COOCCURRENCE_PROBS = f"""
WITH texts AS (SELECT regexp_extract_all(lower(content), {WORDS}) AS words FROM review_files),
shares AS (
    SELECT term, count(*) / sum(count(*)) OVER () AS p FROM (SELECT unnest(words) AS term FROM texts) GROUP BY term
), neighbours AS (SELECT unnest(words[:-2]) AS a, unnest(words[2:]) AS b FROM texts),
pairs AS (
    SELECT word, context, count(*) AS n, count(*) / sum(count(*)) OVER () AS p_pair
    FROM (SELECT a AS word, b AS context FROM neighbours UNION ALL SELECT b, a FROM neighbours)
    GROUP BY word, context
)
SELECT pairs.*, w.p AS p_word, c.p AS p_context, ln(p_pair / (w.p * c.p)) AS pmi
FROM pairs JOIN shares w ON w.term = word JOIN shares c ON c.term = context
"""
