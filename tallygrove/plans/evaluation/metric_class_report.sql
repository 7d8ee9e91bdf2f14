-- Precision, recall and F1 of every class.
WITH classes AS (
    SELECT model_id, y_true AS class_id FROM predictions WHERE y_true IS NOT NULL
    UNION
    SELECT model_id, y_pred FROM predictions WHERE y_pred IS NOT NULL
), tallies AS (
    SELECT model_id, class_id,
        count(*) FILTER (y_true = class_id AND y_pred = class_id) AS tp,
        count(*) FILTER (y_true <> class_id AND y_pred = class_id) AS fp,
        count(*) FILTER (y_true = class_id AND y_pred <> class_id) AS fn
    FROM classes JOIN predictions USING (model_id) GROUP BY ALL
), report AS (
    SELECT *, tp / greatest(tp + fp, 1) AS precision_score,
        tp / greatest(tp + fn, 1) AS recall_score,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
    FROM tallies
)
SELECT * FROM report
