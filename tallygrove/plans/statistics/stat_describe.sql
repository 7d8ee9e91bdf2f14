-- A descriptive summary of the event values of each type.
WITH finite AS (
    SELECT event_type, if(isfinite(value), value, NULL) AS x FROM events
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY event_type) AS d FROM finite
)
SELECT event_type, count(x) AS n, count(*) - count(x) AS nan_count, avg(x) AS mean,
    var_samp(x) AS variance, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q75, q75 - q25 AS iqr,
    if(min(x) < max(x), avg(d ^ 3) / avg(d * d) ^ 1.5, NULL) AS skew,
    if(min(x) < max(x), avg(d ^ 4) / avg(d * d) ^ 2 - 3, NULL) AS kurtosis
FROM centred GROUP BY event_type
