-- Log-scale sums down each column of each matrix.
WITH cells AS (
    SELECT row_id, tensor_id, pos::INT - 1 AS pos, if(isnan(x), NULL, x) AS x
    FROM (SELECT *, generate_subscripts(cells, 1) AS pos, unnest(cells) AS x FROM tensor_rows)
), peaked AS (
    SELECT *, max(x) OVER (PARTITION BY tensor_id, pos) AS peak FROM cells
)
SELECT tensor_id, pos, count(*) AS n,
    if(count(x) = n, max(x) + ln(sum(exp(x - peak))), NULL) AS logsumexp
FROM peaked GROUP BY tensor_id, pos
