-- Euclidean distances to the anchors.
WITH elements AS (
    SELECT vector_id, anchor_id, if(isnan(a), NULL, a) AS a, if(isnan(b), NULL, b) AS b
    FROM (
        SELECT vector_id, anchor_id, unnest(v.vec) AS a, unnest(w.vec) AS b
        FROM feature_vectors v JOIN anchor_vectors w ON len(v.vec) = len(w.vec)
        WHERE len(v.vec) = 16
    )
), distances AS (
    SELECT vector_id, anchor_id, if(count(a - b) = 16, sqrt(sum((a - b) ^ 2)), NULL) AS distance
    FROM elements GROUP BY ALL
)
SELECT *, distance IS NOT NULL AND row_number() OVER (
    PARTITION BY vector_id ORDER BY distance NULLS LAST, anchor_id) = 1 AS nearest
FROM distances
