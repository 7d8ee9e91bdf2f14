-- Class probabilities from the saved forests.
WITH RECURSIVE nodes AS (
    SELECT *,
        feature IS NULL OR threshold IS NULL OR left_id IS NULL OR right_id IS NULL AS is_leaf,
        list_sum(class_counts) AS total,
        if(total > 0, list_position(class_counts, list_max(class_counts)) - 1, NULL) AS vote
    FROM tree_nodes WHERE kind = 'forest'
), walks AS (
    SELECT sample_id, [if(isnan(v), NULL, v) FOR v IN list_value(*COLUMNS('^feature_'))] AS x,
        unnest((SELECT list(node_id) FROM nodes WHERE depth = 0)) AS node_id
    FROM samples
    UNION ALL
    SELECT sample_id, x,
        if(x[right(feature, 1)::INT] > threshold, right_id, left_id)
    FROM walks JOIN nodes USING (node_id) WHERE NOT is_leaf
), reached AS MATERIALIZED (
    SELECT * FROM walks JOIN nodes USING (node_id) WHERE is_leaf
), shares AS (
    SELECT saved_model_id, sample_id, unnest(range(len(class_counts))) AS class_id,
        unnest([if(total > 0, n / total, 1 / len(class_counts)) FOR n IN class_counts]) AS share
    FROM reached
)
SELECT saved_model_id, sample_id, class_id, avg(share) AS probability FROM shares GROUP BY ALL
