-- Ten equal bins over every feature.
WITH cells AS (
    SELECT feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), present AS (
    SELECT * FROM cells WHERE value IS NOT NULL
), ranges AS (
    SELECT feature, count(*) AS n,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM present GROUP BY ALL
), edges AS (
    SELECT feature, n, bin::INT AS bin, low + bin * ((high - low) / 10) AS lower_edge,
        if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges)
), bins AS (
    SELECT e.*, count(p.value) AS bin_count
    FROM edges e
    LEFT JOIN present p ON p.feature IS NOT DISTINCT FROM e.feature
        AND p.value >= e.lower_edge AND p.value < if(e.bin = 9, 'inf'::DOUBLE, e.upper_edge)
    GROUP BY ALL
)
SELECT * EXCLUDE (n), bin_count / n / (upper_edge - lower_edge) AS density FROM bins
