-- uses: survey_page_records
WITH current_pages AS (
    SELECT page_id FROM page_contents
    WHERE failure IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT commodity_desc, statisticcat_desc, state_alpha, year,
       count(*) AS n_records, count(DISTINCT page_id) AS n_pages, avg(amount) AS mean_amount
FROM survey_page_records JOIN current_pages USING (page_id)
GROUP BY ALL
