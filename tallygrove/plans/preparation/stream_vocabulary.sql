-- All categories with their first chunk and their slot.
WITH seen AS (
    SELECT 0 AS block, 'colour' AS column_name, 0 AS number, colour AS category, chunk FROM samples
    UNION ALL
    SELECT 1, 'size_code', size_code, size_code::VARCHAR, chunk FROM samples
    UNION ALL
    SELECT 2, 'lot', 0, lot, chunk FROM samples
)
SELECT column_name, category, min(chunk) AS first_chunk,
    (row_number() OVER (ORDER BY block, number, category) - 1)::INT AS slot
FROM seen WHERE category IS NOT NULL GROUP BY block, column_name, number, category
