-- uses: panel_upload_rows
WITH spans AS (
    SELECT upload_id, min(year) AS first_year, max(year) AS last_year,
           count(*) - count(year) AS n_bad_years, count(year) - count(DISTINCT year) AS n_repeated_years
    FROM panel_upload_rows
    GROUP BY upload_id
)
SELECT upload_id,
       CASE WHEN len(header) = 0 THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN len(records) = 0 THEN 'no_rows'
            ELSE 'ok'
       END AS status,
       CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns,
       len(header)::INT AS n_columns, len(records) AS n_rows, first_year, last_year, n_bad_years, n_repeated_years
FROM upload_fields LEFT JOIN spans USING (upload_id)
