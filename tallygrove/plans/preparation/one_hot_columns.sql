-- The slots of each sample's categories in the vocabulary of the past chunks.
WITH colours AS (
    SELECT colour, row_number() OVER (ORDER BY colour) - 1 AS slot
    FROM samples WHERE chunk <= 8 AND colour IS NOT NULL GROUP BY colour
), sizes AS (
    SELECT size_code, row_number() OVER (ORDER BY size_code) - 1
        + (SELECT count(*) FROM colours) AS slot
    FROM samples WHERE chunk <= 8 AND size_code IS NOT NULL GROUP BY size_code
), lots AS (
    SELECT lot, row_number() OVER (ORDER BY lot) - 1
        + (SELECT count(*) FROM colours) + (SELECT count(*) FROM sizes) AS slot
    FROM samples WHERE chunk <= 8 AND lot IS NOT NULL GROUP BY lot
)
SELECT sample_id,
    ((SELECT count(*) FROM colours) + (SELECT count(*) FROM sizes)
        + (SELECT count(*) FROM lots))::INT AS width,
    colours.slot::INT AS colour_slot, sizes.slot::INT AS size_slot, lots.slot::INT AS lot_slot
FROM samples
LEFT JOIN colours USING (colour) LEFT JOIN sizes USING (size_code) LEFT JOIN lots USING (lot)
