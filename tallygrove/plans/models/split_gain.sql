-- The gain of setting each colour apart.
WITH rules AS (
    SELECT grade, colour AS own,
        unnest((SELECT list(DISTINCT colour) FROM samples WHERE colour IS NOT NULL)) AS colour
    FROM samples
), classes AS (
    SELECT colour, side, count(*) AS n,
        nullif(count(grade), 0) / sum(count(grade)) OVER (PARTITION BY colour, side) AS p
    FROM (SELECT *, unnest(['both', if(own = colour, 'left', 'right')]) AS side FROM rules)
    GROUP BY colour, side, grade
), sides AS (
    SELECT colour, side, sum(n) AS size,
        if(side = 'both', 1, -size / (SELECT count(*) FROM samples)) AS weight,
        coalesce(1 - sum(p * p), 0) AS gini, coalesce(-sum(p * log2(p)), 0) AS entropy
    FROM classes GROUP BY colour, side
)
SELECT colour, sum(if(side = 'left', size, 0))::BIGINT AS n_left,
    sum(if(side = 'right', size, 0))::BIGINT AS n_right,
    sum(weight * gini) AS gini_gain, sum(weight * entropy) AS entropy_gain
FROM sides GROUP BY colour
