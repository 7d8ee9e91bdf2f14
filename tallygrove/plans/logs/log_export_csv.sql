-- Every distinct log entry with flat, sorted fields.
SELECT DISTINCT chunk,
    if(isnan(chunk_accuracy), NULL, chunk_accuracy) AS chunk_accuracy, chunk_size,
    if(isnan(cumulative_accuracy), NULL, cumulative_accuracy) AS cumulative_accuracy,
    entry_id, memory_bytes,
    if(isnan(metrics.accuracy), NULL, metrics.accuracy) AS metrics_accuracy,
    if(isnan(metrics.f1), NULL, metrics.f1) AS metrics_f1,
    if(isnan(metrics.precision), NULL, metrics.precision) AS metrics_precision,
    if(isnan(metrics.recall), NULL, metrics.recall) AS metrics_recall,
    if(isnan(metrics.rolling_accuracy), NULL, metrics.rolling_accuracy) AS metrics_rolling_accuracy,
    model, phase, run_id, if(isnan(score_time_sec), NULL, score_time_sec) AS score_time_sec,
    if(isnan(train_time_sec), NULL, train_time_sec) AS train_time_sec
FROM training_logs
