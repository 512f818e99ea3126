-- uses: panel_first_rows
SELECT farm_id, measure, count(*) AS n_rows, count(x) AS n_values,
       min(year) FILTER (x IS NOT NULL) AS first_year, max(year) FILTER (x IS NOT NULL) AS last_year,
       avg(x) AS mean_value, first(x ORDER BY x IS NULL, row_id) AS first_value, count(x) >= 5 AS usable
FROM panel_first_rows UNPIVOT INCLUDE NULLS (x FOR measure IN (
    yield_bu_acre, trend, jun_shortfall, temp_ja, prec_ja, prec_ja_sq, dummy_2003, acres_harvested, harvest_ha))
GROUP BY farm_id, measure
