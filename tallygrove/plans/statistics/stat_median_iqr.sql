-- Median and interquartile range per source and feature.
WITH cells AS (
    SELECT source_id, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
)
SELECT source_id, feature, count(value) AS n, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
    if(n = count(*), median, NULL) AS strict_median
FROM cells GROUP BY source_id, feature
