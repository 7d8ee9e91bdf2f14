-- Matrices shrunk to norm 1.
WITH cells AS (
    SELECT row_id, tensor_id, pos::INT - 1 AS pos, if(isnan(x), NULL, x) AS x
    FROM (SELECT *, generate_subscripts(cells, 1) AS pos, unnest(cells) AS x FROM tensor_rows)
), norms AS (
    SELECT tensor_id, if(count(x) = count(*), sqrt(sum(x * x)), NULL) AS norm
    FROM cells GROUP BY tensor_id
)
SELECT row_id, pos, norm, if(norm > 1, x / norm, x) AS clipped
FROM cells JOIN norms USING (tensor_id)
