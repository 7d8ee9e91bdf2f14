-- Accuracy in each chunk and up to it.
WITH chunks AS (
    SELECT model_id, chunk, count(*) AS n, count(*) FILTER (y_true = y_pred) AS n_correct
    FROM predictions GROUP BY ALL
)
SELECT *, n_correct / n AS accuracy,
    sum(n_correct) OVER so_far / sum(n) OVER so_far AS cumulative_accuracy
FROM chunks WINDOW so_far AS (PARTITION BY model_id ORDER BY chunk)
