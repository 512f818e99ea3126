SELECT farm_id, year, row_id, county_id,
       nullif(upper(regexp_replace(state, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')), '') AS state,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (farm_id, year, row_id, county_id, state)))
            THEN COLUMNS(* EXCLUDE (farm_id, year, row_id, county_id, state)) END
FROM farm_panel
WHERE year IS NOT NULL
