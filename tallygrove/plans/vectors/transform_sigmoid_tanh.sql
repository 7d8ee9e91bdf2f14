-- Logistic and hyperbolic tangent activations of every cell.
WITH cells AS (
    SELECT row_id, tensor_id, pos::INT - 1 AS pos, if(isnan(x), NULL, x) AS x
    FROM (SELECT *, generate_subscripts(cells, 1) AS pos, unnest(cells) AS x FROM tensor_rows)
)
SELECT row_id, pos, (1 + tanh(x / 2)) / 2 AS sigmoid, sigmoid * (1 - sigmoid) AS sigmoid_derivative,
    tanh(x) AS tanh, 1 - tanh(x) ^ 2 AS tanh_derivative
FROM cells
