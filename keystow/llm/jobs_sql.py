"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BOILERPLATE_REMOVAL = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, string_split(text, chr(10)) AS lines,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM pages
), counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        count(DISTINCT page) OVER (PARTITION BY source, content) AS holders
    FROM lines
), kept AS (
    SELECT page, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n_kept
    FROM counted WHERE content = '' OR holders < 3 OR holders / site_pages <= 0.02
    GROUP BY page
)
SELECT doc_id, source, if(lines IS NULL, NULL, coalesce(text, '')) AS text,
    coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_lines_removed
FROM pages LEFT JOIN kept USING (page)
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
), usable AS MATERIALIZED (
    FROM numbered
    WHERE len(list_filter(vector, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.node, other.node AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND one.node <> other.node
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.98 END
), reached AS (
    SELECT node, vec_id FROM numbered
    UNION
    SELECT partner, vec_id FROM reached JOIN links USING (node)
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.node = numbered.node) AS n_links,
    component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered
JOIN (SELECT node, min(vec_id) AS component_id FROM reached GROUP BY node) USING (node)
"""
