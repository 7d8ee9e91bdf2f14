-- Five metrics of every current log entry.
WITH entries AS (
    SELECT * FROM training_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, model, chunk ORDER BY entry_id DESC) = 1
), series AS (
    SELECT run_id, model, chunk,
        unnest(['chunk_accuracy', 'cumulative_accuracy', 'chunk_error', 'memory_kb', 'f1'])
            AS metric,
        phase,
        unnest([
            chunk_accuracy, cumulative_accuracy, 1 - chunk_accuracy, memory_bytes / 1024, metrics.f1
        ]) AS value
    FROM entries
)
SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM series
