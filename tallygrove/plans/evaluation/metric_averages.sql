-- Binary, macro and micro averages of precision, recall and F1.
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
), every_model AS (
    SELECT * FROM (SELECT DISTINCT model_id FROM predictions) LEFT JOIN report USING (model_id)
), averaged AS (
    SELECT model_id, 'binary' AS average, max(COLUMNS('_score$')) FILTER (class_id = 1)
    FROM every_model GROUP BY model_id
    UNION ALL
    SELECT model_id, 'macro', avg(COLUMNS('_score$')) FROM every_model GROUP BY model_id
    UNION ALL
    SELECT model_id, 'micro', sum(tp) / greatest(sum(tp + fp), 1),
        sum(tp) / greatest(sum(tp + fn), 1), 2 * sum(tp) / greatest(sum(2 * tp + fp + fn), 1)
    FROM every_model GROUP BY model_id
)
SELECT model_id, average, coalesce(precision_score, 0) AS precision_score,
    coalesce(recall_score, 0) AS recall_score, coalesce(f1_score, 0) AS f1_score
FROM averaged
