-- uses: panel_first_rows
SELECT farm_id, year, feature, x AS value,
       x - avg(x) OVER (PARTITION BY feature) AS overall_deviation,
       x - avg(x) OVER (PARTITION BY feature, farm_id) AS farm_deviation
FROM panel_first_rows UNPIVOT (x FOR feature IN (yield_bu_acre, jun_shortfall, temp_ja, prec_ja))
