-- Count, mean and spread per source and feature.
WITH cells AS (
    SELECT source_id, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
)
SELECT source_id, feature, count(value) AS n, avg(value) AS mean, var_pop(value) AS variance,
    stddev_pop(value) AS std, var_samp(value) AS sample_variance
FROM cells GROUP BY ALL
