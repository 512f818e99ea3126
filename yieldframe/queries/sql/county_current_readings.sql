-- uses: county_current_lines
SELECT county_id, element, year, unnest(range(1, 13))::INT AS month, unnest(readings) AS reading
FROM county_current_lines
