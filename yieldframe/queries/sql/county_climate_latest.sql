-- uses: county_current_readings
WITH readings AS (
    SELECT county_id, year, element[1] || '_' || lower(strftime(make_date(2000, month, 1), '%b')) AS name, reading
    FROM county_current_readings
)
SELECT * FROM readings PIVOT (max(reading) FOR name IN (
    't_jan', 't_feb', 't_mar', 't_apr', 't_may', 't_jun', 't_jul', 't_aug', 't_sep', 't_oct', 't_nov', 't_dec',
    'p_jan', 'p_feb', 'p_mar', 'p_apr', 'p_may', 'p_jun', 'p_jul', 'p_aug', 'p_sep', 'p_oct', 'p_nov', 'p_dec'))
