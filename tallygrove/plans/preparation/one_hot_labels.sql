-- One indicator for each graded sample and class.
SELECT sample_id, class_id, (class_id = grade)::DOUBLE AS indicator
FROM (
    SELECT sample_id, grade, unnest(range((SELECT max(grade) + 1 FROM samples))) AS class_id
    FROM samples WHERE grade IS NOT NULL
)
