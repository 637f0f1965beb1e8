"""DuckDB SQL equivalents of the language model jobs that do not use sampling."""

from lexmill.jobs.inputs_sql import WORDS_AND_PUNCTUATION, unnest_with_position

_TRIGRAM_COLUMNS = (
    "unnest(words[:-3]) AS w1, unnest(words[2:-2]) AS w2, unnest(words[3:]) AS w3"
)

_SENTENCE_TRIGRAMS = f"""(
    SELECT w1, w2, w3, count(*) AS n FROM (
        SELECT {_TRIGRAM_COLUMNS} FROM (
            SELECT ['BOS', 'BOS'] || [t FOR t IN tokens IF t IS NOT NULL] || ['EOS', 'EOS'] AS words
            FROM tagged_sentences
        ) WHERE len(words) > 4
    ) GROUP BY ALL
)"""

CHAR_LANGUAGE_MODEL = """
SELECT history, next_char, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY history) AS probability
FROM (
    SELECT unnest(c[:-5]) || unnest(c[2:-4]) || unnest(c[3:-3]) || unnest(c[4:-2]) AS history,
        unnest(c[5:]) AS next_char
    FROM (SELECT regexp_extract_all('~~~~' || content, '(?s).') AS c FROM text_files)
) GROUP BY history, next_char
"""

WORD_LANGUAGE_MODEL = f"""
SELECT w1 || ' ' || w2 AS history, w3 AS next_word, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY w1, w2) AS probability
FROM (
    SELECT {_TRIGRAM_COLUMNS}
    FROM (SELECT ['~', '~'] || regexp_extract_all(content, {WORDS_AND_PUNCTUATION}) AS words FROM text_files)
) GROUP BY w1, w2, w3
"""

NEXT_CHARACTER_LOOKUP = f"""
SELECT prompt_id, history, next_char, probability
FROM (SELECT prompt_id, right('~~~~' || coalesce(prompt, ''), 4) AS history FROM prompts)
JOIN ({CHAR_LANGUAGE_MODEL}) USING (history)
"""

BACKOFF_NEXT_WORDS = f"""
WITH corpus AS (
    SELECT file_id, {unnest_with_position(f"regexp_extract_all(content, {WORDS_AND_PUNCTUATION})", "token")} FROM text_files
), known AS (SELECT token, token AS word FROM corpus GROUP BY token HAVING count(*) >= 2),
files AS (
    SELECT ['~', '~'] || list(coalesce(word, 'UNK') ORDER BY position) AS words
    FROM corpus LEFT JOIN known USING (token) GROUP BY file_id
), model AS (
    SELECT history, w3 AS next_word, count(*) OVER (PARTITION BY history) AS successors,
        count(*) / sum(count(*)) OVER (PARTITION BY history) AS probability,
        row_number() OVER (PARTITION BY history ORDER BY count(*) DESC, w3)::INT AS rank
    FROM (SELECT unnest([[w1, w2], [w2], []]) AS history, w3 FROM (SELECT {_TRIGRAM_COLUMNS} FROM files))
    GROUP BY history, w3 QUALIFY rank <= 5
), prompt_words AS (
    SELECT prompt_id, list(coalesce(word, 'UNK') ORDER BY position) AS words
    FROM (SELECT prompt_id, {unnest_with_position(f"regexp_extract_all(prompt, {WORDS_AND_PUNCTUATION})", "token")} FROM prompts)
    LEFT JOIN known USING (token) GROUP BY prompt_id
), asked AS (
    SELECT prompt_id, unnest([padded[-2:], padded[-1:], []]) AS history FROM (
        SELECT prompt_id, ['~', '~'] || coalesce(words, []) AS padded
        FROM prompts LEFT JOIN prompt_words USING (prompt_id)
    )
)
SELECT prompt_id, rank, len(history)::INT AS history_length, next_word, probability
FROM asked JOIN model USING (history) WHERE successors >= 3 OR len(history) = 0
QUALIFY history_length = max(history_length) OVER (PARTITION BY prompt_id)
"""

KNESER_NEY_MODEL = f"""
SELECT *, n / sum(n) OVER history AS probability, (n - 0.75::DOUBLE) / sum(n) OVER history AS kn_probability,
    sum(n - 0.75::DOUBLE) OVER history / sum(n) OVER history AS seen_mass
FROM {_SENTENCE_TRIGRAMS} WINDOW history AS (PARTITION BY w1, w2)
"""

KNESER_NEY_SCORES = f"""
WITH trigrams AS {_SENTENCE_TRIGRAMS}, asked AS (
    SELECT prompt_id, unnest(range(len(words) - 2))::INT AS position, {_TRIGRAM_COLUMNS}
    FROM (SELECT prompt_id, ['BOS', 'BOS'] || regexp_extract_all(prompt, {WORDS_AND_PUNCTUATION}) AS words FROM prompts)
)
SELECT prompt_id, position, w3 AS token, n IS NOT NULL AS seen, coalesce(
    (n - 0.75::DOUBLE) / total, 0.75::DOUBLE * after_ab / total * before_bc / nullif(around_b - after_ab, 0), 0
) AS probability
FROM asked LEFT JOIN trigrams USING (w1, w2, w3)
LEFT JOIN (SELECT w1, w2, sum(n) AS total, count(*) AS after_ab FROM trigrams GROUP BY ALL) USING (w1, w2)
LEFT JOIN (SELECT w2, w3, count(*) AS before_bc FROM trigrams GROUP BY ALL) USING (w2, w3)
LEFT JOIN (SELECT w2, count(*) AS around_b FROM trigrams GROUP BY ALL) USING (w2)
"""
