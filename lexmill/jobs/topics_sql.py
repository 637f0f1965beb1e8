"""DuckDB SQL reference query for report keywords. It sums chi-squared over all pairs, following the definition."""

from lexmill.jobs.inputs_sql import (
    LONG_LETTER_RUNS,
    unnest_with_position,
    word_list_sql,
)

REPORT_KEYWORDS = f"""
WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, position) AS size FROM (
        SELECT DISTINCT file_id, position, unnest(regexp_extract_all(lower(sentence), {LONG_LETTER_RUNS})) AS term
        FROM (SELECT file_id, {unnest_with_position("string_split_regex(content, '[.!?]')", "sentence")} FROM text_files)
    ) ANTI JOIN {word_list_sql("stop_en")} USING (term)
), terms AS (
    SELECT file_id, term, sum(size)::DOUBLE AS n, sum(count(*)) OVER file AS total,
        row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, term)
            <= (3 * count(*) OVER file + 9) // 10 AS frequent
    FROM present GROUP BY file_id, term WINDOW file AS (PARTITION BY file_id) QUALIFY count(*) OVER file >= 2
), together AS (
    SELECT file_id, w.term AS keyword, g.term AS partner, count(*) AS f
    FROM present w JOIN present g USING (file_id, position) GROUP BY ALL
), expected AS (
    SELECT file_id, w.term AS keyword, g.term AS partner, w.n * g.n / w.total AS e
    FROM terms w JOIN terms g USING (file_id) WHERE g.frequent
), scores AS (
    SELECT file_id, keyword, fsum(if(keyword = partner, 0, (coalesce(f, 0) - e) ** 2 / e)) AS chi2
    FROM expected LEFT JOIN together USING (file_id, keyword, partner) GROUP BY ALL
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY round(chi2, 6) DESC, keyword)::INT AS rank,
    keyword, chi2
FROM scores QUALIFY rank <= 5
"""
