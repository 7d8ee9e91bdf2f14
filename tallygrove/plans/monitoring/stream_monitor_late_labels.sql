-- Every classifier's metrics by the latest truth of each prediction.
WITH latest AS (
    SELECT prediction_id, y_true
    FROM late_labels
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY labelled_at DESC, label_id DESC
    ) = 1
), audited AS (
    SELECT p.model_id, p.prediction_id, p.y_pred, l.prediction_id IS NOT NULL AS relabelled,
        if(relabelled, l.y_true, p.y_true) AS truth
    FROM (SELECT DISTINCT model_id, prediction_id, y_true, y_pred FROM predictions) p
    LEFT JOIN latest l ON l.prediction_id = p.prediction_id
), aged AS (
    SELECT *, if(truth IS NULL, NULL, coalesce(truth = y_pred, false)::INTEGER) AS hit,
        row_number() OVER (PARTITION BY model_id, truth IS NULL ORDER BY prediction_id DESC) AS age
    FROM audited
), by_class AS (
    SELECT model_id, avg(hit) AS f1
    FROM aged, unnest([truth, y_pred]) AS sides(class_id)
    WHERE truth IS NOT NULL AND y_pred IS NOT NULL
    GROUP BY model_id, class_id
)
SELECT model_id, count(*) AS n, count(*) FILTER (relabelled) AS n_relabelled,
    count(truth) AS n_judged,
    coalesce(avg(hit), 0) AS accuracy,
    coalesce(avg(hit) FILTER (age <= 100), 0) AS rolling_accuracy,
    coalesce((SELECT avg(f1) FROM by_class c WHERE c.model_id = aged.model_id), 0) AS macro_f1
FROM aged
GROUP BY model_id
