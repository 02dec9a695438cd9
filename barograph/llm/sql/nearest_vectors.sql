WITH components AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, stored.vec_id,
        coalesce(list_sum(list_transform(
            list_zip(asked.weights, stored.weights), lambda pair: pair[1] * pair[2]
        )), 0)::BIGINT AS score
    FROM components AS asked JOIN components AS stored ON asked.vec_id <> stored.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
