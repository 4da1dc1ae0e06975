"""DuckDB reference queries for the results, or result columns, that SQL can reproduce exactly."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

NEAREST_EMBEDDINGS = """
WITH components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), usable AS (
    SELECT vec_id, place, floor(256 * x)::BIGINT AS x FROM components
    WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.x * v.x)::BIGINT AS score
    FROM usable q JOIN usable v ON q.place = v.place AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY q.vec_id, v.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size,
    (sum(len({_WORDS})) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
