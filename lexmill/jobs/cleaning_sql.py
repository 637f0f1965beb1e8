"""DuckDB SQL reference queries for the cleaning jobs, except those that need NFKD normalization or a stemmer."""

from lexmill.jobs.inputs_sql import (
    CLEANED_POSTS,
    unnest_with_position,
    plain_words,
    word_list_sql,
)

CLEAN_REVIEWS = f"""
SELECT path, {plain_words("content")} AS cleaned,
    {plain_words("regexp_replace(content, '<.+?>', ' ', 'g')")} AS cleaned_no_markup
FROM review_files
"""

CLEAN_POSTS = f"SELECT * FROM {CLEANED_POSTS}"

LEMMATIZE_SENTENCES = f"""
WITH replaced AS (
    SELECT sentence_id, list(coalesce(mapped, token) ORDER BY position) AS lemmas,
        count(*) FILTER (mapped <> token)::INT AS n_changed
    FROM (SELECT sentence_id, {unnest_with_position("tokens", "token")} FROM tagged_sentences)
    LEFT JOIN {word_list_sql("lemmas")} ON term = token
    GROUP BY sentence_id
)
SELECT sentence_id, if(len(tokens) = 0, [], lemmas) AS lemmas, if(len(tokens) = 0, 0, n_changed) AS n_changed
FROM tagged_sentences LEFT JOIN replaced USING (sentence_id)
"""
