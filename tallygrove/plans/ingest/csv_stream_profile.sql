-- A profile of every feature, given the files' lines in a table csv_lines.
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
), present AS (
    SELECT * FROM (
        SELECT 'feature_' || unnest(range(1, 5)) AS feature, unnest(numbers[1:4]) AS value
        FROM lines WHERE good
    ) WHERE value IS NOT NULL
), ranges AS (
    SELECT feature, count(*) AS n,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM present GROUP BY ALL
), edges AS (
    SELECT feature, n, bin::INT AS bin, low + bin * ((high - low) / 8) AS lower_edge,
        if(bin = 7, high, low + (bin + 1) * ((high - low) / 8)) AS upper_edge
    FROM (SELECT *, unnest(range(8)) AS bin FROM ranges)
), bins AS (
    SELECT e.*, count(p.value) AS bin_count
    FROM edges e
    LEFT JOIN present p ON p.feature IS NOT DISTINCT FROM e.feature
        AND p.value >= e.lower_edge AND p.value < if(e.bin = 7, 'inf'::DOUBLE, e.upper_edge)
    GROUP BY ALL
), summaries AS (
    SELECT feature, avg(value) AS mean, var_pop(value) AS variance, stddev_pop(value) AS std,
        quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q75
    FROM present GROUP BY feature
)
SELECT feature, bin, n, mean, variance, std, q25, median, q75, lower_edge, bin_count
FROM bins JOIN summaries USING (feature)
