-- The sample covariance matrix of the embeddings.
WITH firsts AS (
    SELECT embedding::DOUBLE[] AS vector, unnest(range(64))::INT AS dim_a
    FROM embeddings WHERE len(embedding) = 64
), pairs AS (
    SELECT dim_a, vector[dim_a + 1] AS a, unnest(range(64))::INT AS dim_b, unnest(vector) AS b
    FROM firsts
)
SELECT dim_a, dim_b, count(*) AS n,
    if(count(*) FILTER (isfinite(a + b)) = n, covar_samp(a, b) FILTER (isfinite(a + b)), NULL)
        AS covariance
FROM pairs GROUP BY dim_a, dim_b
