-- uses: panel_normalised_rows
SELECT * FROM panel_normalised_rows
WHERE row_id IN (SELECT min(row_id) FROM panel_normalised_rows GROUP BY farm_id, year)
