-- Distances of order 1, 3 and infinity to the anchors.
WITH elements AS (
    SELECT vector_id, anchor_id, if(isnan(a), NULL, a) AS a, if(isnan(b), NULL, b) AS b
    FROM (
        SELECT vector_id, anchor_id, unnest(v.vec) AS a, unnest(w.vec) AS b
        FROM feature_vectors v JOIN anchor_vectors w ON len(v.vec) = len(w.vec)
        WHERE len(v.vec) = 16
    )
)
SELECT vector_id, anchor_id,
    if(count(a - b) = 16, sum(abs(a - b)), NULL) AS manhattan,
    if(count(a - b) = 16, cbrt(sum(abs(a - b) ^ 3)), NULL) AS minkowski_3,
    if(count(a - b) = 16, max(abs(a - b)), NULL) AS chebyshev
FROM elements GROUP BY ALL
