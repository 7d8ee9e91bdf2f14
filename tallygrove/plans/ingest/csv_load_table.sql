-- The good lines as numbers, given the files' lines in a table csv_lines.
WITH texts AS (
    SELECT file_id, line_no, [
        regexp_replace(
            regexp_replace(cell, '^[\pZ\t-\r\x85]*"(.*)"[\pZ\t-\r\x85]*$', '\1'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR cell IN string_split(line, ',')] AS cells
    FROM csv_lines WHERE line_no > 1
), lines AS (
    SELECT file_id, line_no,
        [
            if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL)
            FOR cell IN cells] AS numbers,
        len([cell FOR cell IN cells IF cell IN ('', 'NA', 'NaN', 'nan')]) AS missing,
        len(cells) = 5 AND list_count(numbers) + missing = 5 AS good
    FROM texts
)
SELECT file_id, line_no, numbers[1] AS feature_1, numbers[2] AS feature_2,
    numbers[3] AS feature_3, numbers[4] AS feature_4, numbers[5] AS target
FROM lines WHERE good
