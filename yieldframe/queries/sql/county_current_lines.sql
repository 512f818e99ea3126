-- uses: climate_tokens
SELECT county_id, year, element,
       list_transform(readings, lambda x: nullif(x, if(element = 'temperature', -99.9, -9.99)::DOUBLE)) AS readings
FROM climate_tokens
WHERE defect IS NULL AND county_id IS NOT NULL AND element IN ('temperature', 'precipitation')
QUALIFY row_number() OVER (PARTITION BY county_id, year, element ORDER BY released_at DESC, line_id DESC) = 1
