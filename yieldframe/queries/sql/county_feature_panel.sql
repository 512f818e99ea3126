-- uses: county_june_shortfall, county_soybeans
SELECT county_id, year, state, yield_bu_acre, (year - 1987)::DOUBLE AS trend, jun_shortfall, temp_ja, prec_ja,
       prec_ja_sq, (year = 2003)::DOUBLE AS dummy_2003, acres_harvested, harvest_ha
FROM county_season_weather
JOIN county_june_shortfall USING (county_id, year)
LEFT JOIN county_soybeans USING (county_id, year)
LEFT JOIN counties USING (county_id)
