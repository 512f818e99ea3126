-- uses: panel_first_rows
SELECT count(*) AS n_rows, 14 AS n_columns, min(year) AS first_year, max(year) AS last_year FROM panel_first_rows
