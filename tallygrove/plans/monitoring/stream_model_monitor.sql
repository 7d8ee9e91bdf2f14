-- Cumulative scores and recent accuracy of every classifier.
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
), aged AS (
    SELECT model_id, if(y_true = y_pred, 1, 0) AS hit,
        row_number() OVER (PARTITION BY model_id ORDER BY prediction_id DESC) AS age
    FROM predictions
), models AS (
    SELECT model_id, count(*) AS n, avg(hit) AS accuracy,
        avg(hit) FILTER (age <= 100) AS rolling_accuracy
    FROM aged GROUP BY model_id
)
SELECT model_id, n, accuracy, rolling_accuracy,
    coalesce(max(r.precision_score) FILTER (class_id = 1), 0) AS precision_score,
    coalesce(max(r.recall_score) FILTER (class_id = 1), 0) AS recall_score,
    coalesce(max(r.f1_score) FILTER (class_id = 1), 0) AS f1_score,
    coalesce(avg(r.precision_score), 0) AS macro_precision,
    coalesce(avg(r.recall_score), 0) AS macro_recall, coalesce(avg(r.f1_score), 0) AS macro_f1
FROM models LEFT JOIN report r USING (model_id) GROUP BY ALL
