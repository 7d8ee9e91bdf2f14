-- Histograms of each source's latest 100 values after each chunk.
WITH steps AS (
    SELECT DISTINCT source_id, chunk FROM samples
), latest AS (
    SELECT t.source_id, t.chunk, s.feature_1 AS value
    FROM steps t
    LEFT JOIN samples s ON s.source_id IS NOT DISTINCT FROM t.source_id AND s.chunk <= t.chunk
        AND NOT isnan(s.feature_1)
    QUALIFY row_number() OVER (
        PARTITION BY t.source_id, t.chunk ORDER BY s.chunk DESC, s.sample_id DESC) <= 100
), present AS (
    SELECT * FROM latest WHERE value IS NOT NULL
), ranges AS (
    SELECT source_id, chunk, count(*) AS n,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM present GROUP BY ALL
), edges AS (
    SELECT source_id, chunk, n, bin::INT AS bin, low + bin * ((high - low) / 10) AS lower_edge,
        if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges)
), bins AS (
    SELECT e.*, count(p.value) AS bin_count
    FROM edges e
    LEFT JOIN present p ON p.source_id IS NOT DISTINCT FROM e.source_id AND p.chunk = e.chunk
        AND p.value >= e.lower_edge AND p.value < if(e.bin = 9, 'inf'::DOUBLE, e.upper_edge)
    GROUP BY ALL
)
SELECT * EXCLUDE (n) FROM bins
