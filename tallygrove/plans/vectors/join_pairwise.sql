-- The distance matrix of every set of vectors.
WITH complete AS (
    SELECT * FROM feature_vectors
    WHERE len(vec) = 16 AND list_count(vec) = 16 AND NOT isnan(list_sum(vec))
), elements AS (
    SELECT set_id, v.vector_id AS left_id, w.vector_id AS right_id,
        unnest(v.vec) AS a, unnest(w.vec) AS b
    FROM complete v JOIN complete w USING (set_id)
)
SELECT set_id, left_id, right_id, sqrt(sum((a - b) ^ 2)) AS euclidean, sum(abs(a - b)) AS manhattan,
    1 - coalesce(sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0), 0) AS cosine_distance
FROM elements GROUP BY ALL
