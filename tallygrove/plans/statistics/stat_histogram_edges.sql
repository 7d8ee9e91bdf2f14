-- The third feature on fixed edges, by grade.
WITH placed AS (
    SELECT grade, feature_3 AS x, unnest(range(6))::INT AS bin,
        unnest([2, 5, 10, 20, 50, 100])::DOUBLE AS lower_edge,
        unnest([5, 10, 20, 50, 100, 200])::DOUBLE AS upper_edge
    FROM samples WHERE NOT isnan(feature_3)
)
SELECT grade, bin, lower_edge, upper_edge,
    count(*) FILTER ((bin = 0 OR x >= lower_edge) AND (bin = 5 OR x < upper_edge)) AS bin_count,
    bin_count / count(*) / (upper_edge - lower_edge) AS density
FROM placed GROUP BY grade, bin, lower_edge, upper_edge
