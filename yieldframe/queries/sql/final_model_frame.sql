-- uses: climate_monthly_values, survey_page_records, state_condition_long
WITH months AS (
    SELECT state, year, element, month,
           avg(reading) FILTER (reading <> if(element = 'temperature', -99.9, -9.99)::DOUBLE) AS reading
    FROM climate_monthly_values
    WHERE state IN ('IA', 'IL', 'IN', 'OH', 'MO', 'MN', 'NE') AND year BETWEEN 1988 AND 2024
      AND element IN ('temperature', 'precipitation')
    GROUP BY state, year, element, month
), weather AS (
    SELECT state, year,
           avg(reading) FILTER (element = 'temperature' AND month IN (7, 8)) AS temp_ja,
           avg(reading) FILTER (element = 'precipitation' AND month IN (7, 8)) AS prec_ja,
           avg(reading) FILTER (element = 'precipitation' AND month = 6) AS prec_jun
    FROM months
    GROUP BY state, year
    HAVING count(DISTINCT element) = 2
), finals AS (
    SELECT state_alpha AS state, year,
           avg(amount) FILTER (statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE') AS yield_bu_acre,
           avg(amount) FILTER (statisticcat_desc = 'AREA HARVESTED' AND unit_desc = 'ACRES') AS acres
    FROM survey_page_records
    WHERE source_desc = 'SURVEY' AND sector_desc = 'CROPS' AND group_desc = 'FIELD CROPS'
      AND commodity_desc = 'SOYBEANS' AND agg_level_desc = 'STATE' AND reference_period_desc = 'YEAR'
    GROUP BY state_alpha, year
), weeks AS (
    SELECT state, year,
           coalesce(avg(pct) FILTER (label = 'GOOD'), 0) + coalesce(avg(pct) FILTER (label = 'EXCELLENT'), 0) AS ge
    FROM state_condition_long
    WHERE week BETWEEN 27 AND 35 AND label IN ('EXCELLENT', 'GOOD', 'FAIR', 'POOR', 'VERY POOR')
    GROUP BY state, year, week
), states AS (
    SELECT state, year, coalesce(acres, 0) AS weight, yield_bu_acre, temp_ja, prec_ja, prec_ja * prec_ja AS prec_ja_sq,
           (year - 1987)::DOUBLE AS trend, (year = 2003)::DOUBLE AS dummy_2003, gex_ja_min,
           if(count(prec_jun) OVER own = count(*) OVER own AND prec_jun <= quantile_cont(prec_jun, 0.1) OVER own + 1e-12,
              avg(prec_jun) OVER own - prec_jun, 0) AS jun_shortfall
    FROM weather
    LEFT JOIN finals USING (state, year)
    LEFT JOIN (SELECT state, year, min(ge) AS gex_ja_min FROM weeks GROUP BY state, year) USING (state, year)
    WINDOW own AS (PARTITION BY state)
)
SELECT * EXCLUDE (weight) FROM states
UNION ALL
SELECT 'US', year,
       sum(coalesce(COLUMNS(* EXCLUDE (state, year, weight)), 'nan'::DOUBLE) * weight) / nullif(sum(weight), 0)
FROM states
GROUP BY year
