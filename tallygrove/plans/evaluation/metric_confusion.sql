-- The confusion matrix of every classifier.
WITH classes AS (
    SELECT model_id, y_true AS class_id FROM predictions WHERE y_true IS NOT NULL
    UNION
    SELECT model_id, y_pred FROM predictions WHERE y_pred IS NOT NULL
)
SELECT t.model_id, t.class_id AS true_class, p.class_id AS predicted_class, count(y_true) AS n
FROM classes t
JOIN classes p ON p.model_id = t.model_id
LEFT JOIN predictions r ON r.model_id = t.model_id AND y_true = t.class_id AND y_pred = p.class_id
GROUP BY ALL
