-- Error measures of every regressor.
WITH errors AS (
    SELECT regressor_id, if(isnan(y_pred - y_true), NULL, y_pred - y_true) AS e,
        if(e IS NULL, NULL, y_true) AS truth
    FROM forecasts
)
SELECT regressor_id, count(e) AS n, count(*) - n AS n_missing, avg(e * e) AS mse,
    sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    if(min(truth) = max(truth), 0, 1 - mse / var_pop(truth)) AS r2,
    if(n_missing = 0, mse, NULL) AS strict_mse
FROM errors GROUP BY regressor_id
