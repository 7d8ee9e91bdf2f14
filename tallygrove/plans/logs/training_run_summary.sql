-- A summary of every model's fit entries.
WITH entries AS (
    SELECT * FROM training_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, model, chunk ORDER BY entry_id DESC) = 1
), summaries AS (
    SELECT run_id, model, count(*) AS n_chunks, sum(chunk_size)::BIGINT AS samples_seen,
        last(if(isnan(cumulative_accuracy), NULL, cumulative_accuracy) ORDER BY chunk)
            AS final_accuracy,
        median(if(isnan(train_time_sec), NULL, train_time_sec)) AS median_time_sec
    FROM entries WHERE phase = 'fit' GROUP BY ALL
)
SELECT s.*, s.median_time_sec / nullif(tree.median_time_sec, 0) AS overhead
FROM summaries s LEFT JOIN summaries tree ON tree.run_id = s.run_id AND tree.model = 'decision_tree'
