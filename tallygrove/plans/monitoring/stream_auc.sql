-- The area under the ROC curve of every classifier, 0 without both classes.
WITH used AS (
    SELECT model_id, prediction_id, score, y_true = 1 AS positive
    FROM predictions WHERE y_true IS NOT NULL AND NOT isnan(score)
), ranked AS (
    SELECT *,
        sum(positive::INT) OVER (
            PARTITION BY model_id ORDER BY score DESC, prediction_id) AS ahead
    FROM used
)
SELECT model_id, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative,
    coalesce(sum(ahead) FILTER (NOT positive) / nullif(n_positive * n_negative, 0), 0) AS auc
FROM (SELECT DISTINCT model_id FROM predictions) LEFT JOIN ranked USING (model_id)
GROUP BY model_id
