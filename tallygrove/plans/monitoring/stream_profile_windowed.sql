-- All-time moments beside the quartiles of the latest 1,000 values.
WITH cells AS (
    SELECT sample_id, chunk, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), aged AS (
    SELECT *, if(count(value) OVER newest_first <= 1000, value, NULL) AS recent
    FROM cells WINDOW newest_first AS (PARTITION BY feature ORDER BY sample_id DESC)
)
SELECT feature, count(DISTINCT chunk)::INT AS n_chunks, count(value) AS n, avg(value) AS mean,
    var_pop(value) AS variance, stddev_pop(value) AS std, count(recent)::INT AS window_n,
    quantile_cont(recent, 0.25) AS q25, quantile_cont(recent, 0.5) AS median,
    quantile_cont(recent, 0.75) AS q75
FROM aged GROUP BY feature
