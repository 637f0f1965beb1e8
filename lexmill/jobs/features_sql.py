"""DuckDB SQL reference queries for the feature jobs, except those that need NFKD normalization."""

from lexmill.jobs.inputs_sql import (
    NON_WHITESPACE_RUNS,
    LINES,
    LONG_WORDS,
    REVIEWS,
    WORDS,
    WORDS_AND_PUNCTUATION,
    plain_words,
    word_list_sql,
)

BAG_OF_WORDS = rf"""
WITH words AS (
    SELECT path, split,
        unnest(regexp_extract_all(lower(regexp_replace(text, '[\\''"]', '', 'g')), {LONG_WORDS})) AS term
    FROM {REVIEWS}
), vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id
    FROM words ANTI JOIN {word_list_sql("stop_en")} USING (term) WHERE split = 'train' GROUP BY term
)
SELECT path, term, term_id, count(*)::INT AS n FROM words JOIN vocabulary USING (term) GROUP BY ALL
"""

DOCUMENT_TOP_TERMS = f"""
WITH weights AS (
    SELECT doc_id, term,
        count(*) * (ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS weight
    FROM (SELECT doc_id, unnest(regexp_extract_all({plain_words("text")}, {LONG_WORDS})) AS term FROM documents)
    GROUP BY doc_id, term
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, term)::INT AS rank, term, tfidf
FROM (SELECT *, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY doc_id)) AS tfidf FROM weights) QUALIFY rank <= 5
"""

LINE_TFIDF_PLAIN = f"""
SELECT file_id, line_no, term, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df,
    tf * ln(((SELECT count(*) FROM {LINES}) + 1) / (df + 1)) AS weight
FROM (SELECT file_id, line_no, unnest(regexp_extract_all(text, {WORDS_AND_PUNCTUATION})) AS term FROM {LINES})
GROUP BY file_id, line_no, term
"""

WORD_CHAR_FEATURES = f"""
WITH words AS (SELECT qid, unnest(regexp_extract_all(lower(question_text), {WORDS})) AS word FROM questions),
counts AS (
    SELECT qid, block, term, count(*) AS tf FROM (
        SELECT qid, 'word' AS block, word AS term FROM words
        UNION ALL SELECT qid, 'char', unnest([substr(word, i, 3) FOR i IN range(1, length(word) - 1)]) FROM words
    ) GROUP BY ALL
), features AS (
    SELECT block, term, row_number() OVER (ORDER BY block DESC, term) - 1 AS feature_id,
        ln((1 + (SELECT count(*) FROM questions)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY block, term
)
SELECT qid, feature_id, block, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY qid, block)) AS tfidf
FROM counts JOIN features USING (block, term)
"""

META_FEATURES = rf"""
SELECT qid, len(words)::INT AS num_words, len(list_distinct(words))::INT AS num_unique_words,
    length(question_text)::INT AS num_chars,
    len([w FOR w IN words IF list_contains(stop_words, lower(w))])::INT AS num_stopwords,
    len(regexp_extract_all(question_text, '[[:punct:]]'))::INT AS num_punctuations,
    len([w FOR w IN words IF regexp_matches(w, '\p{{Lu}}') AND NOT regexp_matches(w, '\p{{Ll}}')])::INT
        AS num_words_upper,
    len([w FOR w IN words IF regexp_matches(w, '\p{{Lu}}')
        AND NOT regexp_matches(w, '[\p{{Lu}}\p{{Ll}}]\p{{Lu}}|(^|[^\p{{Lu}}\p{{Ll}}])\p{{Ll}}')])::INT
        AS num_words_title,
    list_avg([length(w) FOR w IN words]) AS mean_word_len
FROM (
    SELECT *, regexp_extract_all(question_text, {NON_WHITESPACE_RUNS}) AS words,
        (SELECT list(term) FROM {word_list_sql("stop_en")}) AS stop_words
    FROM questions
)
"""

PATTERN_FEATURES = f"""
SELECT qid, CASE WHEN question_text IS NOT NULL
    THEN [len(regexp_extract_all(question_text, pattern))::INT FOR pattern IN patterns] END AS counts
FROM (SELECT *, (SELECT list(mapped ORDER BY entry_no) FROM {word_list_sql("patterns")}) AS patterns FROM questions)
"""
