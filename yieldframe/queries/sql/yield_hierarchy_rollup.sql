-- uses: county_yield_area
SELECT commodity, year,
       CASE grouping(c.state, district_id) WHEN 0 THEN 'district' WHEN 1 THEN 'state' ELSE 'nation' END AS level,
       coalesce(c.state, 'US') AS state, district_id, count(*) AS n_counties,
       sum(y.acres_harvested) AS acres_harvested, sum(y.yield_bu_acre * y.acres_harvested) AS production_bu,
       production_bu / sum(y.acres_harvested) AS yield_bu_acre
FROM county_yield_area y JOIN counties c USING (county_id)
WHERE y.yield_bu_acre IS NOT NULL AND y.acres_harvested > 0
GROUP BY commodity, year, ROLLUP (c.state, district_id)
