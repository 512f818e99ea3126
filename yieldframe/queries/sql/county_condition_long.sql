-- uses: county_rating_records
SELECT record_id, county_id, year, week, label, pct FROM county_rating_records
