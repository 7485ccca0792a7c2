"""DuckDB version of the corpus job that can be fully expressed in SQL. Intended for small datasets."""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
  FROM (FROM embeddings WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0)),
scored AS (
  SELECT query.vec_id AS query_id, other.vec_id,
         coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(query.vector, other.vector)]), 0) AS score
  FROM vectors query JOIN vectors other ON other.vec_id != query.vec_id
  WHERE query.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scored QUALIFY rank <= 5"""
