-- The score threshold with the best F1 of every classifier.
WITH used AS (
    SELECT model_id, prediction_id, score, y_true = 1 AS positive
    FROM predictions WHERE y_true IS NOT NULL AND NOT isnan(score)
), candidates AS (
    SELECT DISTINCT model_id, score AS threshold, count(*) OVER at_least AS n_flagged,
        sum(positive::INT) OVER at_least AS tp,
        sum(positive::INT) OVER (PARTITION BY model_id) AS positives
    FROM used WINDOW at_least AS (PARTITION BY model_id ORDER BY score DESC)
)
SELECT model_id, threshold, 2 * tp / (n_flagged + positives) AS f1_score,
    tp / n_flagged AS precision_score, tp / positives AS recall_score, n_flagged
FROM candidates WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, threshold DESC) = 1
