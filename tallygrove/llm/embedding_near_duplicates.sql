-- Every pair of embeddings compared, and the components of those with a cosine of 0.95 or more.
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b
        ON a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id
