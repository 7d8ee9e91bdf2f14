-- Each vector's mean cosine distance to all vectors.
WITH complete AS (
    SELECT * FROM feature_vectors
    WHERE len(vec) = 16 AND list_count(vec) = 16 AND NOT isnan(list_sum(vec))
), elements AS (
    SELECT vector_id, generate_subscripts(vec, 1) AS pos, unnest(vec) AS x,
        sqrt(list_sum([e * e FOR e IN vec])) AS length
    FROM complete
), units AS (
    SELECT vector_id, coalesce(x / nullif(length, 0), 0) AS unit,
        avg(unit) OVER (PARTITION BY pos) AS centre
    FROM elements
)
SELECT vector_id, 1 - sum(unit * centre) AS mean_distance FROM units GROUP BY vector_id
