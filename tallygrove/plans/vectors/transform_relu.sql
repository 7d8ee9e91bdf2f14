-- Rectifier activations of every cell.
WITH cells AS (
    SELECT row_id, tensor_id, pos::INT - 1 AS pos, if(isnan(x), NULL, x) AS x
    FROM (SELECT *, generate_subscripts(cells, 1) AS pos, unnest(cells) AS x FROM tensor_rows)
)
SELECT row_id, pos, if(x < 0, 0, x) AS relu, if(x < 0, 0.01 * x, x) AS leaky_relu,
    if(x > 0, 1, 0)::DOUBLE AS relu_derivative
FROM cells
