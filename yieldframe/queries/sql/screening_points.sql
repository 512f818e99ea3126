-- uses: screening_values
WITH fitted AS (
    SELECT *, x - avg(x) OVER own AS deviation,
           if(min(x) OVER own < max(x) OVER own, regr_slope(yield_bu_acre, x) OVER own, 0) AS slope,
           avg(yield_bu_acre) OVER own + slope * deviation AS fitted_yield
    FROM screening_values
    WINDOW own AS (PARTITION BY feature)
    QUALIFY count(*) OVER own >= 5
)
SELECT feature, 'raw' AS variant, year, x, yield_bu_acre, fitted_yield FROM fitted
UNION ALL
SELECT feature, 'centered', year, deviation, yield_bu_acre, fitted_yield FROM fitted
