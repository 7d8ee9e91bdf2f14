-- Gini impurity and entropy of the grades of every source.
WITH classes AS (
    SELECT source_id, grade, count(grade) AS n,
        nullif(count(grade), 0) / sum(count(grade)) OVER (PARTITION BY source_id) AS p
    FROM samples GROUP BY source_id, grade
)
SELECT source_id, sum(n)::BIGINT AS n_labelled, count(grade)::INT AS n_classes,
    coalesce(1 - sum(p * p), 0) AS gini, coalesce(-sum(p * log2(p)), 0) AS entropy
FROM classes GROUP BY source_id
