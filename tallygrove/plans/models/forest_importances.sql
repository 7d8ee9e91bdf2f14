-- Each feature's share of the splits of every saved model.
WITH counted AS (
    SELECT saved_model_id, name AS feature, count(*) FILTER (split_on = name) AS n_splits
    FROM (
        SELECT saved_model_id, feature AS split_on, 'feature_' || unnest(range(1, 7)) AS name
        FROM tree_nodes
    )
    GROUP BY ALL
)
SELECT *, n_splits / greatest(sum(n_splits) OVER (PARTITION BY saved_model_id), 1) AS importance
FROM counted
