WITH trimmed AS (
    SELECT *, regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text FROM climate_lines
), split AS (
    SELECT *, try_cast(text[1:3] AS INT) AS state_code, try_cast(text[7:10] AS INT) AS year,
           list_transform(
               regexp_extract_all(text[11:], '[^\t-\r\x{85}\pZ]+')[1:12],
               lambda token: CASE WHEN regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                   AND isfinite(try_cast(token AS DOUBLE)) THEN try_cast(token AS DOUBLE) END
           ) AS readings
    FROM trimmed
)
SELECT line_id, element, county_id, released_at, state_code, year, readings,
       CASE WHEN text IS NULL OR text = '' THEN 'blank'
            WHEN NOT regexp_full_match(text[1:3] || text[7:10], '\d{7}') THEN 'bad_header'
            WHEN state_code > 50 AND state_code <> 110 THEN 'other_region'
            WHEN len(readings) < 12 THEN 'too_few_values'
            WHEN list_count(readings) < 12 THEN 'bad_value'
       END AS defect
FROM split
