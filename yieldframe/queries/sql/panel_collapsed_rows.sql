-- uses: panel_normalised_rows
SELECT farm_id, year, count(*) AS n_rows,
       first(county_id ORDER BY county_id IS NULL, row_id) AS county_id,
       first(state ORDER BY state IS NULL, row_id) AS state,
       avg(COLUMNS(* EXCLUDE (farm_id, year, row_id, county_id, state)))
FROM panel_normalised_rows
GROUP BY farm_id, year
