-- Softmax along rows and down columns.
WITH cells AS (
    SELECT row_id, tensor_id, pos::INT - 1 AS pos, if(isnan(x), NULL, x) AS x
    FROM (SELECT *, generate_subscripts(cells, 1) AS pos, unnest(cells) AS x FROM tensor_rows)
), shifted AS (
    SELECT *, x - max(x) OVER (PARTITION BY row_id) AS in_row,
        x - max(x) OVER (PARTITION BY tensor_id, pos) AS in_column
    FROM cells
), totals AS (
    SELECT *,
        if(bool_and(x IS NOT NULL) OVER across, sum(exp(in_row)) OVER across, NULL) AS row_sum,
        if(bool_and(x IS NOT NULL) OVER down, sum(exp(in_column)) OVER down, NULL) AS column_sum
    FROM shifted WINDOW across AS (PARTITION BY row_id), down AS (PARTITION BY tensor_id, pos)
)
SELECT row_id, pos, exp(in_row) / row_sum AS softmax, in_row - ln(row_sum) AS log_softmax,
    exp(in_column) / column_sum AS column_softmax
FROM totals
