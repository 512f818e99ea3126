-- uses: state_yield_area, yield_hierarchy_rollup
WITH finals AS (
    SELECT state_alpha AS state, year,
           avg(amount) FILTER (statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE') AS final_yield,
           avg(amount) FILTER (statisticcat_desc = 'AREA HARVESTED' AND unit_desc = 'ACRES') AS final_acres
    FROM survey_page_records
    WHERE source_desc = 'SURVEY' AND sector_desc = 'CROPS' AND group_desc = 'FIELD CROPS'
      AND commodity_desc = 'SOYBEANS' AND agg_level_desc = 'STATE' AND reference_period_desc = 'YEAR'
    GROUP BY ALL
), from_counties AS (
    SELECT state, year, yield_bu_acre AS county_yield, acres_harvested AS county_acres
    FROM yield_hierarchy_rollup
    WHERE commodity = 'SOYBEANS' AND level = 'state'
)
SELECT state, year, yield_bu_acre AS panel_yield, final_yield, county_yield,
       acres_harvested AS panel_acres, final_acres, county_acres,
       acres_harvested / nullif(final_acres, 0) AS area_overcount
FROM state_yield_area LEFT JOIN finals USING (state, year) LEFT JOIN from_counties USING (state, year)
