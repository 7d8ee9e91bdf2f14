-- Every classifier's area under the ROC curve by the latest truths, 0 without both classes.
WITH latest AS (
    SELECT prediction_id, y_true
    FROM late_labels
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY labelled_at DESC, label_id DESC
    ) = 1
), audited AS (
    SELECT p.model_id, p.score, if(l.prediction_id IS NULL, p.y_true, l.y_true) AS truth
    FROM (SELECT DISTINCT model_id, prediction_id, y_true, score FROM predictions) p
    LEFT JOIN latest l ON l.prediction_id = p.prediction_id
), tallies AS (
    SELECT model_id, count(*) FILTER (truth = 1) AS positives,
        count(*) FILTER (truth != 1) AS negatives,
        sum(positives) OVER (PARTITION BY model_id ORDER BY score DESC) AS at_least
    FROM audited WHERE NOT isnan(score)
    GROUP BY model_id, score
)
SELECT model_id, coalesce(sum(positives), 0)::BIGINT AS n_positive,
    coalesce(sum(negatives), 0)::BIGINT AS n_negative,
    coalesce(
        sum(negatives * (at_least - positives / 2)) / nullif(n_positive * n_negative, 0), 0
    ) AS auc
FROM (SELECT DISTINCT model_id FROM predictions) LEFT JOIN tallies USING (model_id)
GROUP BY model_id
