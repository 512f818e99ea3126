-- uses: survey_page_records
SELECT page_id, position, state_alpha AS state, year,
       try_cast(regexp_extract(reference_period_desc, '\d+') AS INT) AS week,
       regexp_replace(replace(unit_desc, 'PCT ', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS label,
       amount AS pct
FROM survey_page_records
WHERE source_desc = 'SURVEY' AND group_desc = 'FIELD CROPS' AND commodity_desc = 'SOYBEANS'
  AND statisticcat_desc = 'CONDITION' AND agg_level_desc = 'STATE'
  AND state_alpha IN ('IA', 'IL', 'IN', 'OH', 'MO', 'MN', 'NE') AND year BETWEEN 1988 AND 2025 AND week IS NOT NULL
