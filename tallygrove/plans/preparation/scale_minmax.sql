-- Features scaled by the range of the past chunks.
WITH cells AS (
    SELECT sample_id, chunk, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), scaled AS (
    SELECT sample_id, feature,
        coalesce(min(value) FILTER (chunk <= 8) OVER (PARTITION BY feature), 0) AS low,
        coalesce(max(value) FILTER (chunk <= 8) OVER (PARTITION BY feature), 0) AS high,
        (value - low) / if(high = low, 1, high - low) AS x
    FROM cells
)
SELECT sample_id,
    max(x) FILTER (feature = 'feature_1') AS feature_1,
    max(x) FILTER (feature = 'feature_2') AS feature_2,
    max(x) FILTER (feature = 'feature_3') AS feature_3,
    max(x) FILTER (feature = 'feature_4') AS feature_4,
    max(x) FILTER (feature = 'feature_5') AS feature_5,
    max(x) FILTER (feature = 'feature_6') AS feature_6
FROM scaled GROUP BY sample_id
