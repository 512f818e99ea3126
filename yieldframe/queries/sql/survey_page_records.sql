-- uses: page_contents
WITH elements AS (
    SELECT page_id, generate_subscripts(records, 1)::INT AS position, unnest(records) AS record
    FROM page_contents
    WHERE failure IS NULL
), figures AS (
    SELECT *, try_cast(regexp_extract(
        replace(record ->> 'Value', ',', ''),
        '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1) AS DOUBLE) AS figure
    FROM elements
)
SELECT page_id, position,
       record ->> 'source_desc' AS source_desc,
       record ->> 'sector_desc' AS sector_desc,
       record ->> 'group_desc' AS group_desc,
       record ->> 'commodity_desc' AS commodity_desc,
       record ->> 'statisticcat_desc' AS statisticcat_desc,
       record ->> 'agg_level_desc' AS agg_level_desc,
       record ->> 'state_alpha' AS state_alpha,
       try_cast(if(json_type(record, '$.year') = 'BIGINT',
                   record ->> 'year', regexp_extract(record ->> 'year', '^\d+$')) AS INT) AS year,
       record ->> 'reference_period_desc' AS reference_period_desc,
       record ->> 'unit_desc' AS unit_desc,
       CASE WHEN isfinite(figure) THEN figure END AS amount
FROM figures
