-- Majority votes of the saved forests.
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
), votes AS (
    SELECT saved_model_id, kind, label_column, sample_id, vote, count(vote) AS n_votes
    FROM reached GROUP BY ALL
), winners AS (
    SELECT *, coalesce(vote, if(kind = 'tree', -1, 0))::BIGINT AS prediction FROM votes
    QUALIFY row_number() OVER (
        PARTITION BY saved_model_id, sample_id ORDER BY n_votes DESC, vote) = 1
), compared AS (
    SELECT saved_model_id, sample_id, chunk, prediction, n_votes::INT AS n_votes,
        coalesce(prediction = if(label_column = 'target', target, grade), false) AS correct
    FROM winners JOIN samples USING (sample_id)
)
SELECT * EXCLUDE (chunk) FROM compared
