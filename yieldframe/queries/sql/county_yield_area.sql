-- uses: survey_amounts
WITH latest AS (
    SELECT * FROM survey_amounts
    WHERE source_desc = 'SURVEY' AND sector_desc = 'CROPS' AND group_desc = 'FIELD CROPS' AND agg_level_desc = 'COUNTY'
      AND reference_period_desc = 'YEAR' AND county_id IS NOT NULL AND year BETWEEN 1988 AND 2024
      AND (statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE'
           OR statisticcat_desc = 'AREA HARVESTED' AND unit_desc = 'ACRES')
    QUALIFY row_number() OVER (
        PARTITION BY commodity_desc, county_id, year, statisticcat_desc ORDER BY load_time DESC, record_id DESC) = 1
)
SELECT commodity_desc AS commodity, county_id, year,
       max(amount) FILTER (statisticcat_desc = 'YIELD') AS yield_bu_acre,
       max(amount) FILTER (statisticcat_desc = 'AREA HARVESTED') AS acres_harvested,
       acres_harvested * 0.40468564224 AS harvest_ha
FROM latest
GROUP BY commodity_desc, county_id, year
