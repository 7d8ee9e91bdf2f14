-- What scalers and imputers learn from all samples.
WITH cells AS (
    SELECT feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY feature, value) AS times FROM cells
)
SELECT feature, count(value) AS n, coalesce(avg(value), 0) AS mean,
    sqrt(coalesce(var_pop(value), 0) + 1e-8) AS scale,
    coalesce(min(value), 0) AS min_value, coalesce(max(value), 0) AS max_value,
    coalesce(median(value), 0) AS median_fill,
    coalesce(first(value ORDER BY times DESC, value), 0) AS mode_fill
FROM counted GROUP BY feature
