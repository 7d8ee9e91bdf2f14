-- Each classifier's accuracy over its last 100 predictions.
SELECT model_id, row_number() OVER latest AS row_no, prediction_id,
    (count(*) OVER latest)::INT AS window_n,
    avg(if(y_true = y_pred, 1, 0)) OVER latest AS rolling_accuracy
FROM predictions
WINDOW latest AS (PARTITION BY model_id ORDER BY prediction_id ROWS 99 PRECEDING)
