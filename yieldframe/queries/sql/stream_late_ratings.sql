WITH ratings AS (
    SELECT DISTINCT record_id, commodity_desc AS commodity, date_trunc('week', load_time)::DATE AS load_week,
           (load_time::DATE - week_ending)::INT AS delay
    FROM survey_records
    WHERE statisticcat_desc = 'CONDITION'
)
SELECT commodity, load_week, count(*) AS n_records, count(*) - count(delay) AS n_undated,
       count(*) FILTER (delay > 7) AS n_late, max(delay) AS max_delay_days
FROM ratings
GROUP BY ALL
