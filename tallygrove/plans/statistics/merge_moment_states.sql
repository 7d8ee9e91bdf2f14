-- The pooled moment states of every data set and feature.
WITH usable AS (
    SELECT *, min(mean) OVER (PARTITION BY dataset_id, feature) AS origin
    FROM (SELECT DISTINCT * FROM moment_states)
    WHERE n > 0 AND NOT isnan(mean) AND NOT isnan(m2)
), centred AS (
    SELECT *, sum(n * (mean - origin)) OVER pool / sum(n) OVER pool AS shift
    FROM usable WINDOW pool AS (PARTITION BY dataset_id, feature)
), pooled AS (
    SELECT dataset_id, feature, count(*) AS states, sum(n)::BIGINT AS total,
        any_value(origin + shift) AS mean, sum(m2 + n * (mean - origin - shift) ^ 2) AS m2
    FROM centred GROUP BY dataset_id, feature
)
SELECT dataset_id, feature, coalesce(states, 0) AS n_states, coalesce(total, 0) AS n, mean, m2,
    m2 / total AS variance, m2 / nullif(total - 1, 0) AS sample_variance
FROM (SELECT DISTINCT dataset_id, feature FROM moment_states)
LEFT JOIN pooled USING (dataset_id, feature)
