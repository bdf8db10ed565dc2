"""DuckDB reference queries for some of the jobs. They run against views named after the input tables."""

TOP_INNER_PRODUCTS = """
    WITH quantised AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
        FROM quantised q JOIN quantised c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10
"""

EXACT_COSINE_COMPONENTS = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS components
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ), links AS (
        SELECT a.vec_id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.vec_id != b.vec_id
        WHERE list_cosine_similarity(a.components, b.components) >= 0.9
    ), reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION
        SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached GROUP BY vec_id
"""
