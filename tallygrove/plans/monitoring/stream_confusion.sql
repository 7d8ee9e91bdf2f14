-- Confusion matrices over all classes seen, and over 0 and 1.
WITH classes AS (
    SELECT model_id, y_true AS class_id FROM predictions WHERE y_true IS NOT NULL
    UNION
    SELECT model_id, y_pred FROM predictions WHERE y_pred IS NOT NULL
), label_sets AS (
    SELECT model_id, 'grown' AS label_set, class_id FROM classes
    UNION
    SELECT model_id, 'fixed', unnest([0, 1]) FROM predictions
)
SELECT t.model_id, t.label_set, t.class_id AS true_class, p.class_id AS predicted_class,
    count(y_true) AS n
FROM label_sets t
JOIN label_sets p ON p.model_id = t.model_id AND p.label_set = t.label_set
LEFT JOIN predictions r ON r.model_id = t.model_id AND y_true = t.class_id AND y_pred = p.class_id
GROUP BY ALL
