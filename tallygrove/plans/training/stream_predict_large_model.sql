-- Every sample walks every tree of the forest. A split that lacks a child is a leaf.
WITH RECURSIVE nodes AS (
    SELECT *, coalesce(
        feature IS NOT NULL AND threshold IS NOT NULL
        AND left_id IN (SELECT node_id FROM large_forest_nodes)
        AND right_id IN (SELECT node_id FROM large_forest_nodes), false) AS is_split
    FROM large_forest_nodes
), walks AS (
    SELECT sample_id, [feature_1, feature_2, feature_3, feature_4, feature_5, feature_6] AS x,
        node_id
    FROM samples, nodes
    WHERE depth = 0
    UNION ALL
    SELECT sample_id, x, if(NOT isnan(value) AND value > threshold, right_id, left_id)
    FROM (
        SELECT *, x[right(feature, 1)::INTEGER] AS value
        FROM walks JOIN nodes USING (node_id)
        WHERE is_split
    )
), classes AS (
    SELECT sample_id, class_counts, list_sum(class_counts) AS total,
        unnest(class_counts) AS n, generate_subscripts(class_counts, 1) AS place
    FROM walks JOIN nodes USING (node_id)
    WHERE NOT is_split
), tallied AS (
    SELECT sample_id, place - 1 AS prediction,
        count(*) FILTER (total > 0 AND place = list_position(class_counts, list_max(class_counts)))
            AS votes,
        avg(if(total > 0, n / total, 1 / len(class_counts))) AS probability
    FROM classes
    GROUP BY sample_id, place
)
SELECT sample_id, prediction::BIGINT AS prediction, votes::INTEGER AS n_votes, probability
FROM tallied
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY votes DESC, tallied.prediction) = 1
