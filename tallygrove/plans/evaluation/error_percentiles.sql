-- Percentiles of every regressor's absolute error.
WITH errors AS (
    SELECT regressor_id, if(isnan(y_pred - y_true), NULL, abs(y_pred - y_true)) AS e FROM forecasts
)
SELECT regressor_id, count(e) AS n, quantile_cont(e, 0.5) AS p50, quantile_cont(e, 0.9) AS p90,
    quantile_cont(e, 0.95) AS p95, quantile_cont(e, 0.99) AS p99
FROM errors GROUP BY regressor_id
