-- uses: county_current_lines, county_soybeans, county_condition_annual
SELECT county_id, year, t.element IS NOT NULL AS has_temperature, p.element IS NOT NULL AS has_precipitation,
       yield_bu_acre IS NOT NULL AS has_yield, acres_harvested IS NOT NULL AS has_area,
       gex_ja_min IS NOT NULL AS has_ratings, has_yield AND NOT (has_temperature AND has_precipitation) AS yield_lost
FROM (SELECT * FROM county_current_lines WHERE element = 'temperature') t
FULL JOIN (SELECT * FROM county_current_lines WHERE element = 'precipitation') p USING (county_id, year)
FULL JOIN county_soybeans USING (county_id, year)
FULL JOIN county_condition_annual USING (county_id, year)
WHERE year BETWEEN 1988 AND 2024
