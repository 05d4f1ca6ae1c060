WITH codes AS (
    SELECT vec_id, [i FOR i IN generate_series(1, len(embedding))
                    IF embedding[i] > 0 AND NOT isnan(embedding[i])] AS bits
    FROM embeddings WHERE embedding IS NOT NULL
)
SELECT query.vec_id AS query_id, code.vec_id AS neighbor_id,
       len(query.bits) + len(code.bits) - 2 * len(list_intersect(query.bits, code.bits)) AS distance,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank
FROM codes query, codes code
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
