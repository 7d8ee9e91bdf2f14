-- Each chunk clipped to its own quantiles, then scaled by the running range.
WITH cells AS (
    SELECT sample_id, chunk, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), bounds AS (
    SELECT feature, chunk, quantile_cont(value, 0.01) AS floor, quantile_cont(value, 0.99) AS cap
    FROM cells GROUP BY ALL
), clipped AS (
    SELECT sample_id, chunk, feature,
        if(value IS NULL, NULL, greatest(floor, least(cap, value))) AS value
    FROM cells JOIN bounds USING (feature, chunk)
), scaled AS (
    SELECT sample_id, feature,
        min(value) OVER (PARTITION BY feature ORDER BY chunk) AS low,
        max(value) OVER (PARTITION BY feature ORDER BY chunk) AS high,
        (value - low) / if(high = low, 1, high - low) AS x
    FROM clipped
)
SELECT sample_id,
    max(x) FILTER (feature = 'feature_1') AS feature_1,
    max(x) FILTER (feature = 'feature_2') AS feature_2,
    max(x) FILTER (feature = 'feature_3') AS feature_3,
    max(x) FILTER (feature = 'feature_4') AS feature_4,
    max(x) FILTER (feature = 'feature_5') AS feature_5,
    max(x) FILTER (feature = 'feature_6') AS feature_6
FROM scaled GROUP BY sample_id
