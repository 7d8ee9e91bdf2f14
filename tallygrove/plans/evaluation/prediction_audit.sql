-- Predictions beside their latest truth.
WITH latest AS (
    SELECT * FROM late_labels
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY labelled_at DESC, label_id DESC) = 1
)
SELECT DISTINCT prediction_id, model_id, if(label_id IS NULL, p.y_true, l.y_true) AS truth, y_pred,
    label_id IS NOT NULL AS relabelled, coalesce(truth <> y_pred, true) AS mismatch
FROM predictions p LEFT JOIN latest l USING (prediction_id)
