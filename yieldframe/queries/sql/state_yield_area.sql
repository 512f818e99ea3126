-- uses: survey_page_records
SELECT state_alpha AS state, year,
       avg(amount) FILTER (statisticcat_desc = 'YIELD') AS yield_bu_acre,
       sum(coalesce(amount, 0)) FILTER (statisticcat_desc = 'AREA HARVESTED') AS acres_harvested,
       acres_harvested * 0.40468564224 AS harvest_ha
FROM survey_page_records
WHERE source_desc = 'SURVEY' AND sector_desc = 'CROPS' AND group_desc = 'FIELD CROPS'
  AND commodity_desc = 'SOYBEANS' AND agg_level_desc = 'STATE'
  AND state_alpha IN ('IA', 'IL', 'IN', 'OH', 'MO', 'MN', 'NE') AND year BETWEEN 1988 AND 2024
  AND (statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE'
       OR statisticcat_desc = 'AREA HARVESTED' AND unit_desc = 'ACRES')
GROUP BY state_alpha, year
