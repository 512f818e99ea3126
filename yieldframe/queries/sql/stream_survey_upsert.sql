-- uses: survey_amounts
SELECT source_desc, commodity_desc, statisticcat_desc, unit_desc, county_id, year, reference_period_desc,
       last(a.record_id ORDER BY load_time, a.record_id) AS record_id,
       last(a.amount ORDER BY load_time, a.record_id) AS amount,
       first(a.amount ORDER BY load_time, a.record_id) AS first_amount,
       count(DISTINCT a.record_id) AS n_versions
FROM survey_amounts a
WHERE agg_level_desc = 'COUNTY' AND statisticcat_desc <> 'CONDITION'
  AND county_id IS NOT NULL AND year IS NOT NULL AND unit_desc IS NOT NULL AND reference_period_desc IS NOT NULL
GROUP BY ALL
