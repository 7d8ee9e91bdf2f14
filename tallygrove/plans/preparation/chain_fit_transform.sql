-- Features filled by past medians, then standardised by the filled past.
WITH cells AS (
    SELECT sample_id, chunk, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), filled AS (
    SELECT sample_id, chunk, feature,
        coalesce(value, median(value) FILTER (chunk <= 8) OVER (PARTITION BY feature), 0) AS value
    FROM cells
), scaled AS (
    SELECT sample_id, feature, (value - avg(value) FILTER (chunk <= 8) OVER own)
        / sqrt(var_pop(value) FILTER (chunk <= 8) OVER own + 1e-8) AS x
    FROM filled WINDOW own AS (PARTITION BY feature)
)
SELECT sample_id,
    max(x) FILTER (feature = 'feature_1') AS feature_1,
    max(x) FILTER (feature = 'feature_2') AS feature_2,
    max(x) FILTER (feature = 'feature_3') AS feature_3,
    max(x) FILTER (feature = 'feature_4') AS feature_4,
    max(x) FILTER (feature = 'feature_5') AS feature_5,
    max(x) FILTER (feature = 'feature_6') AS feature_6
FROM scaled GROUP BY sample_id
