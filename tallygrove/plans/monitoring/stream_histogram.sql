-- Each source's histogram of the third feature.
WITH present AS (
    SELECT source_id, feature_3 AS value FROM samples WHERE NOT isnan(feature_3)
), ranges AS (
    SELECT source_id, count(*) AS n,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM present GROUP BY ALL
), edges AS (
    SELECT source_id, n, bin::INT AS bin, low + bin * ((high - low) / 10) AS lower_edge,
        if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges)
), bins AS (
    SELECT e.*, count(p.value) AS bin_count
    FROM edges e
    LEFT JOIN present p ON p.source_id IS NOT DISTINCT FROM e.source_id
        AND p.value >= e.lower_edge AND p.value < if(e.bin = 9, 'inf'::DOUBLE, e.upper_edge)
    GROUP BY ALL
)
SELECT * EXCLUDE (n) FROM bins
