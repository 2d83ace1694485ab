"""DuckDB reference SQL for validating the corpus queries on small tables."""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
), urls AS (
    SELECT
        page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_IS_FINITE_SQL = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings WHERE {_IS_FINITE_SQL}
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked
    JOIN vectors AS found ON asked.vec_id % 50 = 0 AND asked.vec_id <> found.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE {_IS_FINITE_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS peer
    FROM vectors AS one
    JOIN vectors AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, peer FROM reach JOIN links ON links.vec_id = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = component_id AS kept
FROM reach
GROUP BY vec_id
"""

DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:], words[3:])[:greatest(1, len(words) - 2)]) AS shingle
    FROM split
), sizes AS (
    SELECT doc_id, count(shingles.doc_id) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT one.doc_id, other.doc_id AS peer, count(*) AS n
    FROM shingles AS one
    JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, peer
    FROM shared
    JOIN sizes AS one ON one.doc_id = shared.doc_id
    JOIN sizes AS other ON other.doc_id = peer
    WHERE 100 * n >= 85 * (one.n_shingles + other.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, peer FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reach
JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

CLEANED_LINES = r"""
WITH numbered AS (
    SELECT doc_id, source, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT
        *,
        regexp_replace(line, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS content,
        content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes
    FROM numbered
), cleaned AS (
    SELECT
        doc_id,
        count(*) AS n_lines,
        count(*) FILTER (goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS rest
    FROM judged
    GROUP BY doc_id
)
SELECT
    doc_id,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed,
    length(rest) AS n_chars,
    md5(rest) AS text_md5
FROM documents
LEFT JOIN cleaned USING (doc_id)
"""
