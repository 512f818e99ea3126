-- uses: state_feature_rows, build_condition_features
WITH rated AS (
    SELECT year, yield_bu_acre, f.* EXCLUDE (state, year), acres_harvested, harvest_ha
    FROM build_condition_features f LEFT JOIN state_feature_rows USING (state, year)
)
SELECT year, sum(COLUMNS(* EXCLUDE (year, acres_harvested, harvest_ha)) * harvest_ha) / sum(harvest_ha),
       sum(acres_harvested) AS acres_harvested, sum(harvest_ha) AS harvest_ha
FROM rated
GROUP BY year
HAVING sum(harvest_ha) > 0 AND count(rated.yield_bu_acre) = count(*)
