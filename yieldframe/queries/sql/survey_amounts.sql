WITH figures AS (
    SELECT *, try_cast(regexp_extract(
        replace(value, ',', ''),
        '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1) AS DOUBLE) AS figure
    FROM survey_records
)
SELECT * EXCLUDE (figure), CASE WHEN isfinite(figure) THEN figure END AS amount FROM figures
