-- uses: climate_monthly_values
WITH readings AS (
    SELECT state, year, element[1] || '_' || lower(strftime(make_date(2000, month, 1), '%b')) AS name, reading
    FROM climate_monthly_values
    WHERE element IN ('temperature', 'precipitation')
      AND state IN ('IA', 'IL', 'IN', 'OH', 'MO', 'MN', 'NE') AND year BETWEEN 1988 AND 2024
)
SELECT * FROM readings PIVOT (avg(reading) FOR name IN (
    't_jan', 't_feb', 't_mar', 't_apr', 't_may', 't_jun', 't_jul', 't_aug', 't_sep', 't_oct', 't_nov', 't_dec',
    'p_jan', 'p_feb', 'p_mar', 'p_apr', 'p_may', 'p_jun', 'p_jul', 'p_aug', 'p_sep', 'p_oct', 'p_nov', 'p_dec'))
