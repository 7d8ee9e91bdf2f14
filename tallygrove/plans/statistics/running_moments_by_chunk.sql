-- Running moments and drift of every feature after each chunk.
WITH cells AS (
    SELECT chunk, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), so_far AS (
    SELECT feature, step.chunk, value, cells.chunk = step.chunk AS own
    FROM (SELECT DISTINCT chunk FROM samples) step JOIN cells ON cells.chunk <= step.chunk
)
SELECT feature, chunk, count(value) FILTER (own) AS n, avg(value) FILTER (own) AS mean,
    count(value) AS running_n, avg(value) AS running_mean, var_pop(value) AS running_variance,
    (mean - avg(value) FILTER (NOT own)) / sqrt(var_pop(value) FILTER (NOT own) + 1e-8) AS drift
FROM so_far GROUP BY feature, chunk
