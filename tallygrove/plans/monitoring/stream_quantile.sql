-- Quartiles of every feature within each class.
WITH cells AS (
    SELECT target, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
)
SELECT target, feature, count(value) AS n,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75
FROM cells GROUP BY ALL
