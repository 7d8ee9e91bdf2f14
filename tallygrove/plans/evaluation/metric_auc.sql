-- The area under the ROC curve of every classifier and of all together.
WITH used AS (
    SELECT model_id, prediction_id, score, y_true = 1 AS positive
    FROM predictions WHERE y_true IS NOT NULL AND NOT isnan(score)
), with_pool AS (
    SELECT * FROM used UNION ALL SELECT * REPLACE (NULL AS model_id) FROM used
), ranked AS (
    SELECT *,
        sum(positive::INT) OVER (
            PARTITION BY model_id ORDER BY score DESC, prediction_id) AS ahead,
        sum(positive::INT) OVER (PARTITION BY model_id ORDER BY score DESC) AS at_least,
        sum(positive::INT) OVER (PARTITION BY model_id, score) AS tied
    FROM with_pool
)
SELECT m.model_id, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative,
    sum(ahead) FILTER (NOT positive) / nullif(n_positive * n_negative, 0) AS auc_ordered,
    sum(at_least - tied / 2) FILTER (NOT positive) / nullif(n_positive * n_negative, 0)
        AS auc_grouped
FROM (SELECT model_id FROM predictions UNION SELECT NULL) m
LEFT JOIN ranked r ON r.model_id IS NOT DISTINCT FROM m.model_id
GROUP BY m.model_id
