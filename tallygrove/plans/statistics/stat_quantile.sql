-- Exact percentiles of every feature.
WITH cells AS (
    SELECT feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
)
SELECT feature, unnest([0, 1, 5, 25, 50, 75, 95, 99, 100]) AS pct, count(value) AS n,
    unnest(quantile_cont(value, [0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1])) AS value
FROM cells GROUP BY feature
