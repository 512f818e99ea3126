-- uses: survey_amounts
SELECT source_desc, commodity_desc, statisticcat_desc, agg_level_desc, unit_desc,
       count(*) AS n_rows, count(DISTINCT record_id) AS n_records, count(DISTINCT county_id) AS n_counties,
       count(amount) AS n_numeric, min(year) AS first_year, max(year) AS last_year,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM survey_amounts
GROUP BY ALL
