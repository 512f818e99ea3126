-- uses: panel_first_rows
WITH judged AS (
    SELECT farm_id, year, year BETWEEN 1988 AND 2019 AS in_range,
           trend + jun_shortfall + temp_ja + prec_ja + prec_ja_sq IS NOT NULL AS scorable,
           scorable AND yield_bu_acre + dummy_2003 IS NOT NULL AS complete
    FROM (SELECT DISTINCT farm_id FROM farm_panel) LEFT JOIN panel_first_rows USING (farm_id)
)
SELECT farm_id, count(*) FILTER (in_range AND complete) AS n_train,
       count(*) FILTER (in_range AND NOT complete) AS n_incomplete, min(year) FILTER (complete) AS first_complete_year,
       CASE WHEN count(*) FILTER (year = 2020) = 0 THEN 'no_target_row'
            WHEN count(*) FILTER (year = 2020 AND scorable) = 0 THEN 'incomplete_target_row'
            WHEN n_train = 0 THEN 'no_training_rows'
            WHEN n_train < 5 THEN 'short_training'
            ELSE 'ok'
       END AS status
FROM judged
GROUP BY farm_id
