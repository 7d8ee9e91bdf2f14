-- Covariance and correlation of the features within each source.
WITH cells AS (
    SELECT sample_id, source_id, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), complete AS (
    SELECT * FROM cells QUALIFY count(value) OVER (PARTITION BY sample_id) = 6
)
SELECT a.source_id, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
    covar_samp(a.value, b.value) AS covariance,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
FROM complete a JOIN complete b USING (sample_id) GROUP BY a.source_id, a.feature, b.feature
