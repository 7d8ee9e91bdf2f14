-- The ROC curve of every classifier.
WITH used AS (
    SELECT model_id, prediction_id, score, y_true = 1 AS positive
    FROM predictions WHERE y_true IS NOT NULL AND NOT isnan(score)
), points AS (
    SELECT model_id, row_number() OVER so_far AS point_no, score AS threshold,
        sum(1 - positive::INT) OVER so_far / sum(1 - positive::INT) OVER whole AS fpr,
        sum(positive::INT) OVER so_far / sum(positive::INT) OVER whole AS tpr
    FROM used
    WINDOW whole AS (PARTITION BY model_id), so_far AS (
        PARTITION BY model_id ORDER BY score DESC, prediction_id ROWS UNBOUNDED PRECEDING)
    QUALIFY bool_or(positive) OVER whole AND NOT bool_and(positive) OVER whole
)
SELECT * FROM points
UNION ALL
SELECT DISTINCT model_id, 0, NULL, 0, 0 FROM points
