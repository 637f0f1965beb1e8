"""DuckDB SQL equivalents of the ingestion jobs."""

from lexmill.jobs.inputs_sql import LABELLED_QUESTIONS, LINES, REVIEWS, VECTORS

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
# Try to match a quoted field first, and fall back to an unquoted one if no delimiter follows the closing quote.
_DELIVERED_RECORDS = rf"""(
WITH cells AS (
    SELECT path, received_at, unnest(found) AS cell, generate_subscripts(found, 1) AS place FROM (
        SELECT *, regexp_extract_all(content || e'\r\n', '(?:{_QUOTED_FIELD_PATTERN}|[^,\n]*?)(?:,|\r?\n)') AS found
        FROM question_files)
), fields AS (
    SELECT *, regexp_replace(cell, '(,|\r?\n)$', '') AS field, count(*) FILTER (ends_with(cell, e'\n')) OVER (
        PARTITION BY path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM cells
), records AS (
    SELECT path, received_at, record_no, string_agg(field, ',' ORDER BY place) AS record,
        list(if(regexp_full_match(field, '{_QUOTED_FIELD_PATTERN}'), replace(field[2:-2], '""', '"'), field) ORDER BY place) AS f
    FROM fields GROUP BY path, received_at, record_no HAVING record <> ''
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY record_no) > 1
)
SELECT *, f[1] AS qid, nullif(f[2], '') AS question_text, try_cast(f[3] AS INT) AS target, CASE
    WHEN NOT regexp_matches(path, '^(train|test)/') THEN 'unknown folder'
    WHEN len(f) <> if(path LIKE 'train/%', 3, 2) THEN 'wrong number of fields'
    WHEN f[1] = '' THEN 'empty qid'
    WHEN f[3] NOT IN ('0', '1') THEN 'bad target' END AS reason
FROM records
)"""

INGEST_QUESTION_FILES = f"SELECT path, qid, question_text, target FROM {_DELIVERED_RECORDS} WHERE reason IS NULL"

AUDIT_QUESTION_DELIVERIES = f"""
SELECT path, reason, count(*) AS n_rejected, (sum(count(*)) OVER (PARTITION BY path))::BIGINT AS n_records,
    arg_min(record, record_no) AS first_record
FROM {_DELIVERED_RECORDS} GROUP BY path, reason QUALIFY reason IS NOT NULL
"""

UPSERT_QUESTION_DELIVERIES = f"""
SELECT qid, question_text, target, path AS source_path
FROM (SELECT * FROM {_DELIVERED_RECORDS} WHERE reason IS NULL UNION ALL BY NAME SELECT * FROM questions)
QUALIFY row_number() OVER (PARTITION BY qid ORDER BY received_at DESC NULLS LAST, path DESC, record_no DESC) = 1
"""

LOAD_REVIEW_FOLDERS = f"SELECT * FROM {REVIEWS}"

LOAD_WORD_VECTORS = f"SELECT * FROM {VECTORS}"

NUMBERED_LINES = f"SELECT * FROM {LINES}"

EXPORT_LABEL_LINES = rf"""
SELECT qid, if(row_number() OVER (ORDER BY row_no) <= 4 * count(*) OVER () // 5, 'train', 'test') AS split,
    '__label__' || target || ' ' || regexp_replace(coalesce(question_text, ''), '[\r\n]', ' ', 'g') AS line
FROM {LABELLED_QUESTIONS}
"""
