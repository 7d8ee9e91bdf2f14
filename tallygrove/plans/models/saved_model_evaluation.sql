-- The area under the ROC curve and the squared error of every class of every saved model.
WITH RECURSIVE nodes AS (
    SELECT *,
        feature IS NULL OR threshold IS NULL OR left_id IS NULL OR right_id IS NULL AS is_leaf,
        list_sum(class_counts) AS total
    FROM tree_nodes
), walks AS (
    SELECT sample_id, target, grade,
        [if(isnan(v), NULL, v) FOR v IN list_value(*COLUMNS('^feature_'))] AS x,
        unnest((SELECT list(node_id) FROM nodes WHERE depth = 0)) AS node_id
    FROM samples
    UNION ALL
    SELECT sample_id, target, grade, x,
        if(x[right(feature, 1)::INT] > threshold, right_id, left_id)
    FROM walks JOIN nodes USING (node_id) WHERE NOT is_leaf
), shares AS (
    SELECT saved_model_id, sample_id, if(label_column = 'target', target, grade) AS label,
        unnest(range(len(class_counts))) AS class_id,
        unnest([if(total > 0, n / total, 1 / len(class_counts)) FOR n IN class_counts]) AS share
    FROM walks JOIN nodes USING (node_id) WHERE is_leaf
), scores AS (
    SELECT saved_model_id, class_id, sample_id, label = class_id AS positive,
        round(avg(share), 9) AS score
    FROM shares WHERE label IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sum(positive::INT) OVER (
        PARTITION BY saved_model_id, class_id ORDER BY score DESC, sample_id) AS ahead
    FROM scores
)
SELECT saved_model_id, class_id, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative,
    sum(ahead) FILTER (NOT positive) / nullif(n_positive * n_negative, 0) AS auc,
    avg((score - positive::INT) ** 2) AS mse
FROM (SELECT DISTINCT saved_model_id, unnest(range(len(class_counts))) AS class_id FROM nodes)
LEFT JOIN ranked USING (saved_model_id, class_id)
GROUP BY saved_model_id, class_id
