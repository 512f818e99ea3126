-- uses: county_soybeans
WITH latest AS (
    SELECT county_id, year, reference_period_desc AS period, amount
    FROM survey_amounts
    WHERE source_desc = 'SURVEY' AND sector_desc = 'CROPS' AND group_desc = 'FIELD CROPS' AND agg_level_desc = 'COUNTY'
      AND commodity_desc = 'SOYBEANS' AND statisticcat_desc = 'YIELD' AND unit_desc = 'BU / ACRE'
      AND reference_period_desc LIKE '%FORECAST'
    QUALIFY row_number() OVER (PARTITION BY county_id, year, period ORDER BY load_time DESC, record_id DESC) = 1
)
SELECT state, period, count(*) AS n_pairs, avg(amount - yield_bu_acre) AS bias,
       avg(abs(amount - yield_bu_acre)) AS mae, sqrt(avg((amount - yield_bu_acre) ^ 2)) AS rmse
FROM latest JOIN county_soybeans USING (county_id, year) JOIN counties USING (county_id)
WHERE amount IS NOT NULL AND yield_bu_acre IS NOT NULL
GROUP BY ALL
