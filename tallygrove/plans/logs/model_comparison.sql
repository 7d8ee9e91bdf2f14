-- Tree and forest accuracy of the runs whose chunks line up.
WITH entries AS (
    SELECT * FROM training_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, model, chunk ORDER BY entry_id DESC) = 1
), chunks AS (
    SELECT run_id, chunk, count(*) AS models,
        max(known) FILTER (model = 'decision_tree') AS tree_accuracy,
        max(known) FILTER (model = 'random_forest') AS forest_accuracy
    FROM (SELECT *, if(isnan(cumulative_accuracy), NULL, cumulative_accuracy) AS known FROM entries)
    WHERE phase = 'fit' AND model IN ('decision_tree', 'random_forest') GROUP BY ALL
)
SELECT * EXCLUDE (models), forest_accuracy - tree_accuracy AS difference
FROM chunks QUALIFY min(models) OVER (PARTITION BY run_id) = 2
