-- uses: state_season_weather, state_yield_area
SELECT state, year, yield_bu_acre, (year - 1987)::DOUBLE AS trend,
       if(prec_jun <= quantile_cont(prec_jun, 0.1) OVER own + 1e-12, avg(prec_jun) OVER own - prec_jun, 0)
           AS jun_shortfall,
       temp_ja, prec_ja, prec_ja_sq, (year = 2003)::DOUBLE AS dummy_2003, acres_harvested, harvest_ha
FROM state_season_weather LEFT JOIN state_yield_area USING (state, year)
WINDOW own AS (PARTITION BY state)
