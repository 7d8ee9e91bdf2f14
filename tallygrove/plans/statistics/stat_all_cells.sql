-- A summary of all cells of each matrix.
WITH cells AS (
    SELECT row_id, tensor_id, pos::INT - 1 AS pos, if(isnan(x), NULL, x) AS x
    FROM (SELECT *, generate_subscripts(cells, 1) AS pos, unnest(cells) AS x FROM tensor_rows)
), centred AS (
    SELECT tensor_id, x, x - avg(x) OVER (PARTITION BY tensor_id) AS d
    FROM (SELECT DISTINCT tensor_id FROM tensor_rows) LEFT JOIN cells USING (tensor_id)
)
SELECT tensor_id, count(x) AS n, avg(x) AS mean, avg(d * d) AS variance, sqrt(avg(d * d)) AS std,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.9) AS p90,
    quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
    if(min(x) < max(x), avg(d ^ 3) / avg(d * d) ^ 1.5, NULL) AS skewness,
    if(min(x) < max(x), avg(d ^ 4) / avg(d * d) ^ 2 - 3, NULL) AS kurtosis
FROM centred GROUP BY tensor_id
