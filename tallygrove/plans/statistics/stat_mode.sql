-- The most frequent values of each source.
WITH feature_4_modes AS (
    SELECT source_id, feature_4 AS value, count(*) AS n
    FROM samples WHERE NOT isnan(feature_4) GROUP BY source_id, feature_4
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY n DESC, value) = 1
), colour_modes AS (
    SELECT source_id, colour AS value, count(*) AS n
    FROM samples WHERE colour IS NOT NULL GROUP BY source_id, colour
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY n DESC, value) = 1
), lot_modes AS (
    SELECT source_id, lot AS value, count(*) AS n
    FROM samples WHERE lot IS NOT NULL GROUP BY source_id, lot
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY n DESC, value) = 1
)
SELECT s.source_id, f.value AS feature_4_mode, coalesce(f.n, 0) AS feature_4_count,
    c.value AS colour_mode, coalesce(c.n, 0) AS colour_count,
    l.value AS lot_mode, coalesce(l.n, 0) AS lot_count
FROM (SELECT DISTINCT source_id FROM samples) s
LEFT JOIN feature_4_modes f ON f.source_id IS NOT DISTINCT FROM s.source_id
LEFT JOIN colour_modes c ON c.source_id IS NOT DISTINCT FROM s.source_id
LEFT JOIN lot_modes l ON l.source_id IS NOT DISTINCT FROM s.source_id
