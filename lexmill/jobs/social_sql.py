"""DuckDB SQL reference queries for the social media jobs that do not train a model."""

from lexmill.jobs.inputs_sql import (
    NON_WHITESPACE_RUNS,
    CLEANED_POSTS,
    LONG_LETTER_RUNS,
    LONG_WORDS,
    POSTS,
    word_list_sql,
)

_AUTHOR_TERMS = f"""(
    SELECT post_id, username, unnest(regexp_extract_all(cleaned, {LONG_WORDS})) AS term
    FROM {CLEANED_POSTS} WHERE username IS NOT NULL
)"""

SEARCH_POSTS = f"""
SELECT search, post_id, username, tweet, stats.likes AS likes FROM (
    (SELECT 'terms' AS search, * FROM {POSTS}
     WHERE contains(lower(tweet), 'vörlex') AND contains(lower(tweet), 'nätbruk')
     ORDER BY created_at DESC NULLS LAST, post_id DESC LIMIT 10)
    UNION ALL SELECT 'language', * FROM {POSTS} WHERE lang = 'sv' AND contains(lower(tweet), 'vörlex')
    UNION ALL SELECT 'author', * FROM {POSTS} WHERE username = 'vumneavi_live'
)
"""

BRAND_PERCEPTION_REPORT = f"""
WITH selected AS (SELECT tweet FROM {POSTS} WHERE lang = 'sv' AND contains(lower(tweet), 'vörlex')),
terms AS (
    SELECT 'word' AS kind, term
    FROM (SELECT unnest(regexp_extract_all(lower(tweet), {LONG_LETTER_RUNS})) AS term FROM selected)
    ANTI JOIN {word_list_sql("stop_sv")} USING (term)
    UNION ALL SELECT if(starts_with(term, '#'), 'hashtag', 'mention'), term
    FROM (SELECT unnest(regexp_extract_all(tweet, {NON_WHITESPACE_RUNS})) AS term FROM selected)
    WHERE regexp_matches(term, '^[#@]')
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, term)::INT AS rank, term,
    count(*) AS n, count(*) / max(count(*)) OVER (PARTITION BY kind) AS weight
FROM terms GROUP BY kind, term QUALIFY rank <= if(kind = 'word', 200, 10)
"""

AUTHOR_TERM_CLOUDS = f"""
SELECT username, row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, term)::INT AS rank, term,
    count(*) AS n, count(*) / max(count(*)) OVER (PARTITION BY username) AS weight
FROM {_AUTHOR_TERMS} GROUP BY username, term QUALIFY rank <= 200
"""

AUTHOR_TOP_TAGS = f"""
SELECT username, if(starts_with(term, '#'), 'hashtag', 'mention') AS kind,
    row_number() OVER (PARTITION BY username, kind ORDER BY count(*) DESC, term)::INT AS rank, term, count(*) AS n
FROM (SELECT username, unnest(regexp_extract_all(tweet, {NON_WHITESPACE_RUNS})) AS term FROM {POSTS})
WHERE username IS NOT NULL AND regexp_matches(term, '^[#@]') GROUP BY username, kind, term QUALIFY rank <= 10
"""

TOP_POST_WORDS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rank, term, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(cleaned, {LONG_WORDS})) AS term FROM {CLEANED_POSTS})
GROUP BY term QUALIFY rank <= 100
"""

AUTHOR_TOP_TERMS = f"""
WITH weights AS (
    SELECT post_id, username, term,
        count(*) * (ln((1 + n_posts) / (1 + count(*) OVER (PARTITION BY username, term))) + 1) AS weight
    FROM {_AUTHOR_TERMS}
    JOIN (SELECT username, count(*) AS n_posts FROM {POSTS} GROUP BY username) USING (username)
    GROUP BY post_id, username, term, n_posts
), normalized AS (
    SELECT *, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY post_id)) AS tfidf FROM weights
)
SELECT post_id, username,
    row_number() OVER (PARTITION BY post_id ORDER BY round(tfidf, 9) DESC, term)::INT AS rank, term, tfidf
FROM normalized QUALIFY rank <= 5
"""

WORD_NGRAM_COUNTS = f"""
SELECT ngram, n_words, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts FROM (
    SELECT post_id, n_words,
        unnest([array_to_string(words[i : i + n_words - 1], ' ') FOR i IN range(1, len(words) - n_words + 2)])
            AS ngram
    FROM (
        SELECT post_id, regexp_extract_all(lower(tweet), {LONG_WORDS}) AS words, unnest([1, 2, 3]) AS n_words
        FROM {POSTS}
    )
) GROUP BY ALL
"""
