-- uses: climate_tokens
SELECT line_id, element, coalesce(defect, 'unknown_code') AS reason
FROM climate_tokens
WHERE defect IS NOT NULL OR state_code NOT IN (SELECT state_code FROM state_codes)
