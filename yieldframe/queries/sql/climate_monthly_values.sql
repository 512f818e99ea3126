-- uses: climate_tokens
SELECT line_id, unnest(range(1, 13))::INT AS month, element, county_id, t.state_code, state, year,
       unnest(readings) AS reading
FROM climate_tokens t LEFT JOIN state_codes c ON t.state_code = c.state_code
WHERE defect IS NULL
