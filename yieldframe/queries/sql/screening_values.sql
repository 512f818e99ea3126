-- uses: screening_frame
UNPIVOT (SELECT * EXCLUDE (acres_harvested, harvest_ha) FROM screening_frame)
ON COLUMNS(* EXCLUDE (year, yield_bu_acre)) INTO NAME feature VALUE x
