-- Root mean squared, mean and largest error of every regressor.
WITH errors AS (
    SELECT regressor_id, if(isnan(y_pred - y_true), NULL, y_pred - y_true) AS e FROM forecasts
)
SELECT regressor_id, unnest(['rmse', 'bias', 'max_error']) AS metric, count(e) AS n,
    unnest([sqrt(avg(e * e)), avg(e), max(abs(e))]) AS value
FROM errors GROUP BY regressor_id
