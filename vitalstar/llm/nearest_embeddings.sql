-- Every query is scored against every other row.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT
        q.vec_id AS query_id, r.vec_id,
        list_sum(list_transform(list_zip(q.weights, r.weights), lambda w: w[1] * w[2])) AS product
    FROM vectors AS q JOIN vectors AS r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS "rank",
    vec_id, score
FROM (SELECT *, coalesce(product, 0)::BIGINT AS score FROM scores)
QUALIFY "rank" <= 5
