-- uses: screening_values
WITH lines AS (
    SELECT feature, count(*) AS n_obs, min(x) = max(x) AS flat,
           if(flat, avg(yield_bu_acre) * min(x) / (min(x) ^ 2 + 1), regr_slope(yield_bu_acre, x)) AS coef,
           if(flat, avg(yield_bu_acre) / (min(x) ^ 2 + 1), regr_intercept(yield_bu_acre, x)) AS intercept,
           CASE WHEN min(yield_bu_acre) < max(yield_bu_acre) THEN if(flat, 0, regr_r2(yield_bu_acre, x)) END AS r2
    FROM screening_values
    GROUP BY feature
    HAVING count(*) >= 5
)
SELECT feature, (row_number() OVER (ORDER BY round(r2, 9) DESC NULLS LAST, feature))::INT AS position,
       n_obs, coef, intercept, r2
FROM lines
