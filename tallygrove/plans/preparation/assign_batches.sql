-- Consecutive batches of 100 samples.
SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS row_no, row_no // 100 AS batch_no
FROM samples
