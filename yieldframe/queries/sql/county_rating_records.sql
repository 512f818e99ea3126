-- uses: survey_amounts
SELECT record_id, county_id, year, try_cast(regexp_extract(reference_period_desc, '\d+') AS INT) AS week,
       regexp_replace(replace(unit_desc, 'PCT ', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS label,
       amount AS pct, load_time
FROM survey_amounts
WHERE source_desc = 'SURVEY' AND group_desc = 'FIELD CROPS' AND commodity_desc = 'SOYBEANS'
  AND statisticcat_desc = 'CONDITION' AND agg_level_desc = 'COUNTY'
  AND county_id IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL
