-- The area under every learning curve.
WITH entries AS (
    SELECT * FROM training_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, model, chunk ORDER BY entry_id DESC) = 1
), points AS (
    SELECT run_id, model, if(isnan(chunk_accuracy), NULL, chunk_accuracy) AS y,
        sum(chunk_size) OVER (PARTITION BY run_id, model ORDER BY chunk) AS x
    FROM entries WHERE phase = 'fit'
), strips AS (
    SELECT *, (x - lag(x) OVER along) * (y + lag(y) OVER along) / 2 AS strip
    FROM points WINDOW along AS (PARTITION BY run_id, model, y IS NULL ORDER BY x)
)
SELECT run_id, model, count(y) AS n_points, sum(strip) AS area,
    area / (max(x) FILTER (y IS NOT NULL) - min(x) FILTER (y IS NOT NULL)) AS mean_height
FROM strips GROUP BY run_id, model
