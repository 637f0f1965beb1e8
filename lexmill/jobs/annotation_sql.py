"""DuckDB SQL reference queries for the rule-based and count-based annotation jobs."""

from lexmill.jobs.inputs_sql import (
    LINES,
    NON_SPACE,
    SPACE,
    unnest_with_position,
    word_list_sql,
)

_TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}_]+|{NON_SPACE}"


def _matches_with_offsets_sql(table: str, keys: str, text: str, pattern: str) -> str:
    """Build a subquery of capture group 1 matches and their offsets. Full matches must cover the text without gaps."""
    return f"""(
        SELECT {keys}, position, match,
            (sum(length(piece)) OVER (PARTITION BY {keys} ORDER BY position)
                - length(piece) + instr(piece, match) - 1)::INT AS start_offset,
            start_offset + length(match)::INT AS end_offset
        FROM (
            SELECT {keys}, unnest(regexp_extract_all({text}, '{pattern}')) AS piece,
                {unnest_with_position(f"regexp_extract_all({text}, '{pattern}', 1)", "match")}
            FROM {table}
        )
    )"""


def _tagged_tokens_sql(tags_column: str) -> str:
    return f"""(
        SELECT sentence_id, unnest({tags_column}) AS tag, {unnest_with_position("tokens", "token")}
        FROM tagged_sentences WHERE len(tokens) = len({tags_column})
    )"""


_SPAN_BOUNDS = "min(position) AS start_token, max(position) + 1 AS end_token"
_SPAN_TEXT = "coalesce(string_agg(token, ' ' ORDER BY position), '')"

_MENTIONS = f"""(
    WITH RECURSIVE tokens AS {_matches_with_offsets_sql(LINES, "file_id, line_no", "text", f"{SPACE}*({_TOKEN_PATTERN})")},
    names AS (SELECT term, mapped, string_split(term, ' ') AS words FROM {word_list_sql("gazetteer")}),
    places AS (
        SELECT *, list(match) OVER rest AS ahead, list(end_offset) OVER rest AS ends FROM tokens
        WINDOW rest AS (
            PARTITION BY file_id, line_no ORDER BY position ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        )
    ), longest AS (
        SELECT file_id, line_no, start_offset, ends[len(words)] AS end_offset, term AS name, mapped AS label
        FROM places JOIN names ON words[1] = match WHERE ahead[:len(words)] = words
        QUALIFY row_number() OVER (PARTITION BY file_id, line_no, position ORDER BY len(words) DESC) = 1
    ), kept AS (
        SELECT * FROM longest QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY start_offset) = 1
        UNION ALL
        SELECT later.* FROM kept JOIN longest later USING (file_id, line_no)
        WHERE later.start_offset >= kept.end_offset
        QUALIFY row_number() OVER (PARTITION BY later.file_id, later.line_no ORDER BY later.start_offset) = 1
    )
    SELECT * FROM kept
)"""

SPLIT_SENTENCES = f"""
SELECT doc_id, position AS sentence_no, start_offset, end_offset, match AS sentence FROM {_matches_with_offsets_sql(
    "documents", "doc_id", "text || ' '", f"(?s){SPACE}*(.*?[.!?]|.*{NON_SPACE}){SPACE}"
)}
"""

ANNOTATE_TOKENS = rf"""
SELECT file_id, position, start_offset, end_offset, match AS token,
    nullif(regexp_replace(match, '\P{{L}}', '', 'g'), '') AS normalized
FROM {_matches_with_offsets_sql("text_files", "file_id", "content", f"{SPACE}*({_TOKEN_PATTERN})")}
"""

POS_TAG_SENTENCES = f"""
WITH learned AS (SELECT * FROM {_tagged_tokens_sql("pos_tags")} WHERE token IS NOT NULL AND tag IS NOT NULL),
by_word AS (
    SELECT token, tag AS word_tag FROM learned GROUP BY token, tag
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, tag) = 1
), by_suffix AS (
    SELECT right(token, 3) AS suffix, tag AS suffix_tag FROM learned GROUP BY suffix, tag
    QUALIFY row_number() OVER (PARTITION BY suffix ORDER BY count(*) DESC, tag) = 1
)
SELECT sentence_id, position, token, coalesce(word_tag, suffix_tag, 'NN') AS tag,
    CASE WHEN word_tag IS NOT NULL THEN 'word' WHEN suffix_tag IS NOT NULL THEN 'suffix' ELSE 'default' END AS basis
FROM (
    SELECT sentence_id, {unnest_with_position("tokens", "token")} FROM tagged_sentences
    WHERE len(tokens) IS DISTINCT FROM len(pos_tags)
) LEFT JOIN by_word USING (token) LEFT JOIN by_suffix ON suffix = right(token, 3)
WHERE token IS NOT NULL
"""

CHUNK_NOUN_PHRASES = f"""
WITH linked AS (
    SELECT *, coalesce(
        tag IN ('JJ', 'NN') AND lag(tag) OVER (PARTITION BY sentence_id ORDER BY position) IN ('DT', 'JJ'), false
    ) AS continues FROM {_tagged_tokens_sql("pos_tags")}
), runs AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY sentence_id ORDER BY position) AS run FROM linked
)
SELECT sentence_id, {_SPAN_BOUNDS}, {_SPAN_TEXT} AS phrase FROM runs GROUP BY sentence_id, run HAVING bool_or(tag = 'NN')
"""

MERGE_IOB_SPANS = f"""
WITH linked AS (
    SELECT *, substr(tag, 3) AS label, coalesce(
        starts_with(tag, 'I-')
            AND lag(tag) OVER (PARTITION BY sentence_id ORDER BY position) IN (tag, 'B-' || substr(tag, 3)),
        false
    ) AS continues FROM {_tagged_tokens_sql("entity_tags")}
), runs AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY sentence_id ORDER BY position) AS run FROM linked
)
SELECT sentence_id, {_SPAN_BOUNDS}, label, {_SPAN_TEXT} AS entity
FROM runs WHERE regexp_matches(tag, '^[BI]-') GROUP BY sentence_id, run, label
"""

TAG_ENTITIES = f"""
SELECT file_id, line_no, start_offset, end_offset, substr(text, start_offset + 1, end_offset - start_offset) AS text,
    label
FROM {_MENTIONS} JOIN {LINES} USING (file_id, line_no)
"""

REPORT_ENTITY_COUNTS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, name AS entity, count(*) AS n
FROM {_MENTIONS} GROUP BY name QUALIFY rank <= 100
"""

ENTITY_COOCCURRENCE = f"""
WITH named AS (SELECT DISTINCT file_id, line_no, name FROM {_MENTIONS})
SELECT a.name AS entity_a, b.name AS entity_b, count(*) AS n_lines, count(DISTINCT file_id) AS n_files
FROM named a JOIN named b USING (file_id, line_no) WHERE a.name < b.name GROUP BY ALL
"""
