-- uses: panel_first_rows
SELECT 'farm' AS level, county_id, * EXCLUDE (county_id, row_id, state) FROM panel_first_rows
UNION ALL
SELECT 'county', county_id, NULL, year,
       CASE WHEN sum(harvest_ha) > 0 AND count(COLUMNS('^(yield|trend|jun|temp|prec|dummy)')) = count(*)
            THEN sum(COLUMNS('^(yield|trend|jun|temp|prec|dummy)') * harvest_ha) / sum(harvest_ha) END,
       coalesce(sum(acres_harvested), 0), coalesce(sum(harvest_ha), 0)
FROM panel_first_rows
WHERE county_id IS NOT NULL
GROUP BY county_id, year
