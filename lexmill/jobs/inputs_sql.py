"""DuckDB SQL for the shared inputs. Each constant is a regex pattern or a subquery."""

_WHITESPACE_CHARS = r"\s\x0B\x{85}\p{Z}"
SPACE = f"[{_WHITESPACE_CHARS}]"
NON_SPACE = f"[^{_WHITESPACE_CHARS}]"

NON_WHITESPACE_RUNS = f"'{NON_SPACE}+'"
WORDS = r"'[\p{L}\p{N}_]+'"
LONG_WORDS = r"'[\p{L}\p{N}_]{2,}'"
LONG_LETTER_RUNS = r"'\p{L}{2,}'"
WORDS_AND_PUNCTUATION = rf"'[\p{{L}}\p{{N}}_]+|{NON_SPACE}'"


def word_list_sql(name: str) -> str:
    return f"(SELECT entry_no, term, mapped FROM word_lists WHERE list_name = '{name}')"


def unnest_with_position(array_expr: str, alias: str) -> str:
    """Return SELECT expressions that unnest an array as ``alias`` with a zero-based ``position`` column."""
    return f"unnest({array_expr}) AS {alias}, unnest(range(len({array_expr})))::INT AS position"


def plain_words(text_expr: str) -> str:
    unquoted = rf"""regexp_replace({text_expr}, '[\\''"]', '', 'g')"""
    return rf"lower(trim(regexp_replace({unquoted}, '[^\p{{L}}\p{{N}}_]+', ' ', 'g')))"


LABELLED_QUESTIONS = "(SELECT * FROM questions WHERE target IN (0, 1))"

POSTS = "(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scraped_at DESC) = 1)"

CLEANED_POSTS = rf"""(
    WITH linked AS (
        SELECT post_id, username, tweet, array_to_string(list_filter(
            regexp_extract_all(lower(tweet), {NON_WHITESPACE_RUNS}), lambda t: NOT starts_with(t, 'pic.')
        ), ' ') AS text FROM {POSTS}
    ), bare AS (
        SELECT * REPLACE (regexp_replace(
            regexp_replace(text, 'https?.*?([\p{{L}}\p{{N}}_]+)\.[\p{{L}}\p{{N}}_]+(/ )?', '\1', 'g'),
            '[[:punct:]]', '', 'g'
        ) AS text), (SELECT list(term) FROM {word_list_sql("stop_sv")}) AS stop_words FROM linked
    )
    SELECT post_id, username, CASE WHEN tweet IS NOT NULL THEN coalesce(array_to_string(
        list_filter(regexp_extract_all(text, '[^ ]+'), lambda t: NOT list_contains(stop_words, t)), ' '
    ), '') END AS cleaned FROM bare
)"""

REVIEWS = """(
    SELECT path, split_part(path, '/', 1) AS split, (split_part(path, '/', 2) = 'pos')::INT AS sentiment,
        content AS text
    FROM review_files WHERE regexp_full_match(path, '(train|test)/(neg|pos)/[^/]+')
)"""

LINES = rf"""(
    SELECT file_id, position AS line_no, text FROM (SELECT file_id, {unnest_with_position("lines", "text")} FROM (
        SELECT file_id,
            list_filter(string_split_regex(content, '[\r\n]'), lambda l: regexp_matches(l, '{NON_SPACE}')) AS lines
        FROM text_files
    ))
)"""

VECTORS = r"""(
    WITH split AS (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS pieces FROM vector_lines),
    last AS (
        SELECT pieces[1] AS word, line_no, pieces[2:] AS numbers FROM split
        QUALIFY row_number() OVER (PARTITION BY pieces[1] ORDER BY line_no DESC) = 1
    )
    SELECT word, line_no, list_transform(numbers, lambda x: try_cast(x AS FLOAT)) AS vector FROM last
    WHERE len(numbers) = 300 AND 300 = len(list_filter(numbers, lambda x:
        regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS FLOAT))))
)"""

QUESTION_WORDS = f"""(
    SELECT qid, row_no, {unnest_with_position("regexp_extract_all(question_text, '[^ ]+')", "term")} FROM questions
)"""

WORD_INDEX = f"""(
    SELECT row_number() OVER (ORDER BY count(*) DESC, min([row_no, position]))::INT AS term_id, term,
        count(*) AS n, count(DISTINCT qid) AS n_questions
    FROM {QUESTION_WORDS} GROUP BY term QUALIFY term_id < 250000
)"""
