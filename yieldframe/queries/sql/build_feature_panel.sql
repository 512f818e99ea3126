-- uses: state_feature_rows
SELECT * FROM state_feature_rows
UNION ALL
SELECT 'US', year,
       CASE WHEN sum(harvest_ha) > 0 AND count(COLUMNS(* EXCLUDE (state, year, harvest_ha))) = count(*)
            THEN sum(COLUMNS(* EXCLUDE (state, year, harvest_ha)) * harvest_ha) / sum(harvest_ha) END,
       coalesce(sum(harvest_ha), 0)
FROM state_feature_rows
GROUP BY year
