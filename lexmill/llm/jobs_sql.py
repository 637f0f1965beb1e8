"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

CONTAMINATION_REPORT = r"""
WITH words AS (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), items AS (
    SELECT id, w, least(10, len(w)) AS n FROM words WHERE side = 'item' AND len(w) > 0
), windows AS (
    SELECT id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage FROM items
), probes AS (
    SELECT row_no, unnest(range(1, len(w) - n + 2)) AS first,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM words, (SELECT DISTINCT n FROM items) WHERE side = 'doc'
), hits AS (
    SELECT row_no, id::VARCHAR AS item, unnest(range(first, first + n)) AS word FROM probes JOIN windows USING (passage)
), found AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN found USING (row_no) WHERE side = 'doc'
"""

LARGEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products QUALIFY rank <= 20
"""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""

LINES_LEFT_AFTER_DEDUPLICATION = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, position, line, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split)
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, position, line, coalesce(keeper = doc_id, true) AS stays FROM lines LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BEST_MATCHING_DOCUMENTS = r"""
WITH terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE side = 'doc' GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_documents
), lengths AS (
    SELECT doc_id, 100 - 75 + 75 * sum(tf) * n_documents // n_terms AS m
    FROM postings, corpus GROUP BY doc_id, n_documents, n_terms
), scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM terms JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    WHERE side = 'item' GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

STRONGEST_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang, unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS words
        FROM pieces, range(1, 5) sizes(size)
    ) GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) >= 2 AND f >= 30
), cuts AS (
    SELECT c.lang, c.words, a, head.f AS l, rest.f AS r, (2000000::HUGEINT * a // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, words[i:j] AS words, max(a) AS around FROM candidates, range(1, 4) firsts(i), range(2, 5) lasts(j)
    WHERE i < j AND j <= len(candidates.words) AND j - i + 1 < len(candidates.words) GROUP BY ALL
), totals AS (
    SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang
), standing AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM cuts LEFT JOIN inner_phrases USING (lang, words) JOIN totals USING (lang)
    WHERE 100 * coalesce(around, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM standing QUALIFY rank <= 2000
"""
