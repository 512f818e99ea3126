-- uses: panel_first_rows, panel_upload_rows
WITH winners AS (
    SELECT r.* FROM panel_upload_rows r JOIN panel_uploads u USING (upload_id)
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.farm_id, year ORDER BY received_at DESC, upload_id DESC, row_no) = 1
)
SELECT farm_id, year, 'kept' AS action, NULL::BIGINT AS upload_id, * EXCLUDE (farm_id, year, row_id)
FROM panel_first_rows ANTI JOIN winners USING (farm_id, year)
UNION ALL BY NAME
SELECT w.* EXCLUDE (row_no), if(row_id IS NULL, 'inserted', 'updated') AS action, county_id
FROM winners w LEFT JOIN panel_first_rows USING (farm_id, year)
