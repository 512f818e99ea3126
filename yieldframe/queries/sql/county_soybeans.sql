-- uses: county_yield_area
SELECT * EXCLUDE (commodity) FROM county_yield_area WHERE commodity = 'SOYBEANS'
