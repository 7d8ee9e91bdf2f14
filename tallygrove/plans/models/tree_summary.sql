-- Size, depth and impurity of every saved tree.
WITH nodes AS (
    SELECT *, list_sum(class_counts)::BIGINT AS total,
        if(total > 0, 1 - list_sum([n ^ 2 FOR n IN class_counts]) / total ^ 2, 0) AS gini
    FROM tree_nodes
)
SELECT saved_model_id, tree_no, count(*) AS n_nodes, count(*) - count(feature) AS n_leaves,
    max(nodes.depth) AS depth, max(total) FILTER (nodes.depth = 0) AS n_labelled,
    max(gini) FILTER (nodes.depth = 0) AS root_gini,
    sum(total * gini) FILTER (feature IS NULL) / greatest(sum(total) FILTER (feature IS NULL), 1)
        AS leaf_gini
FROM nodes GROUP BY saved_model_id, tree_no
