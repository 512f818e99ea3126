-- uses: state_feature_rows, build_condition_features
WITH rated AS (
    SELECT * FROM state_feature_rows LEFT JOIN build_condition_features USING (state, year)
)
SELECT * FROM rated
UNION ALL BY NAME
SELECT 'US' AS state, year,
       CASE WHEN sum(harvest_ha) > 0 AND count(COLUMNS(* EXCLUDE (state, year, acres_harvested, harvest_ha))) = count(*)
            THEN sum(COLUMNS(* EXCLUDE (state, year, acres_harvested, harvest_ha)) * harvest_ha) / sum(harvest_ha) END,
       coalesce(sum(acres_harvested), 0) AS acres_harvested, coalesce(sum(harvest_ha), 0) AS harvest_ha
FROM rated
GROUP BY year
