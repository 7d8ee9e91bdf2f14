-- Features filled by each of four strategies.
WITH cells AS (
    SELECT sample_id, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY feature, value) AS times FROM cells
), fills AS (
    SELECT feature, unnest(['mean', 'median', 'most_frequent', 'constant']) AS strategy,
        unnest([avg(value), median(value), first(value ORDER BY times DESC, value), -1]) AS fill
    FROM counted GROUP BY feature
)
SELECT sample_id, strategy,
    max(coalesce(value, fill, 0)) FILTER (feature = 'feature_1') AS feature_1,
    max(coalesce(value, fill, 0)) FILTER (feature = 'feature_2') AS feature_2,
    max(coalesce(value, fill, 0)) FILTER (feature = 'feature_3') AS feature_3,
    max(coalesce(value, fill, 0)) FILTER (feature = 'feature_4') AS feature_4,
    max(coalesce(value, fill, 0)) FILTER (feature = 'feature_5') AS feature_5,
    max(coalesce(value, fill, 0)) FILTER (feature = 'feature_6') AS feature_6
FROM cells JOIN fills USING (feature) GROUP BY ALL
