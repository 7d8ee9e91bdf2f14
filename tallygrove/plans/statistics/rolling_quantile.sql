-- Quartiles of each source's latest 100 values after each chunk.
WITH steps AS (
    SELECT DISTINCT source_id, chunk FROM samples
), latest AS (
    SELECT t.source_id, t.chunk, s.feature_3 AS value
    FROM steps t
    LEFT JOIN samples s ON s.source_id IS NOT DISTINCT FROM t.source_id AND s.chunk <= t.chunk
        AND NOT isnan(s.feature_3)
    QUALIFY row_number() OVER (
        PARTITION BY t.source_id, t.chunk ORDER BY s.chunk DESC, s.sample_id DESC) <= 100
)
SELECT source_id, chunk, count(value)::INT AS n,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75
FROM latest GROUP BY ALL
