-- The best threshold of every feature by both criteria.
WITH cells AS (
    SELECT target, feature, if(isnan(value), NULL, value) AS value
    FROM samples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^feature_')))
), distinct_values AS (
    SELECT feature, value, count(*) AS n, count(target) AS labelled,
        count(*) FILTER (target = 1) AS ones
    FROM cells GROUP BY ALL
), candidates AS (
    SELECT feature, (value + lead(value) OVER below) / 2 AS threshold,
        (sum(n) OVER below)::BIGINT AS n_left, (sum(n) OVER above)::BIGINT AS n_right,
        [
            sum(ones) OVER whole / greatest(sum(labelled) OVER whole, 1),
            sum(ones) OVER below / greatest(sum(labelled) OVER below, 1),
            sum(ones) OVER above / greatest(sum(labelled) OVER above, 1)
        ] AS shares
    FROM distinct_values
    WINDOW whole AS (PARTITION BY feature),
        below AS (PARTITION BY feature ORDER BY value NULLS FIRST),
        above AS (PARTITION BY feature ORDER BY value NULLS FIRST
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), rated AS (
    SELECT *,
        [
            CASE WHEN p IN (0, 1) THEN 0 WHEN criterion = 'gini' THEN 2 * p * (1 - p)
                ELSE -p * log2(p) - (1 - p) * log2(1 - p) END
            FOR p IN shares] AS impurity,
        impurity[1] - (n_left * impurity[2] + n_right * impurity[3]) / (n_left + n_right) AS gain
    FROM (SELECT *, unnest(['gini', 'entropy']) AS criterion FROM candidates)
    WHERE threshold IS NOT NULL
), leaders AS (
    SELECT *, max(gain) OVER (PARTITION BY criterion, feature) AS best,
        max(gain) OVER (PARTITION BY criterion) AS top
    FROM rated QUALIFY gain >= best - 1e-12
)
SELECT criterion, feature, threshold, gain, n_left, n_right,
    feature = min(feature) FILTER (best >= top - 1e-12) OVER (PARTITION BY criterion) AS chosen
FROM leaders QUALIFY threshold = min(threshold) OVER (PARTITION BY criterion, feature)
