-- Each chunk filled and standardised by all chunks up to it.
WITH cells AS (
    SELECT sample_id, chunk, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), filled AS (
    SELECT sample_id, chunk, feature,
        coalesce(value, avg(value) OVER (PARTITION BY feature ORDER BY chunk), 0) AS value
    FROM cells
), scaled AS (
    SELECT sample_id, feature,
        (value - avg(value) OVER so_far) / sqrt(var_pop(value) OVER so_far + 1e-8) AS x
    FROM filled WINDOW so_far AS (PARTITION BY feature ORDER BY chunk)
)
SELECT sample_id,
    max(x) FILTER (feature = 'feature_1') AS feature_1,
    max(x) FILTER (feature = 'feature_2') AS feature_2,
    max(x) FILTER (feature = 'feature_3') AS feature_3,
    max(x) FILTER (feature = 'feature_4') AS feature_4,
    max(x) FILTER (feature = 'feature_5') AS feature_5,
    max(x) FILTER (feature = 'feature_6') AS feature_6
FROM scaled GROUP BY sample_id
