-- uses: survey_page_records
SELECT year, avg(amount) AS yield_bu_acre, avg(amount) * 0.0272155422 / 0.40468564224 AS yield_t_ha
FROM survey_page_records
WHERE source_desc = 'SURVEY' AND sector_desc = 'CROPS' AND group_desc = 'FIELD CROPS'
  AND commodity_desc = 'SOYBEANS' AND agg_level_desc = 'NATIONAL'
  AND statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE' AND year BETWEEN 1988 AND 2024
GROUP BY year
