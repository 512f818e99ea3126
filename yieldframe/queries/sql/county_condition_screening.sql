-- uses: county_condition_annual, county_soybeans
WITH features AS (
    UNPIVOT county_condition_annual ON COLUMNS(* EXCLUDE (county_id, year)) INTO NAME feature VALUE x
), lines AS (
    SELECT county_id, feature, count(*) AS n_obs, min(x) = max(x) AS flat,
           if(flat, avg(yield_bu_acre) * min(x) / (min(x) ^ 2 + 1), regr_slope(yield_bu_acre, x)) AS coef,
           if(flat, avg(yield_bu_acre) / (min(x) ^ 2 + 1), regr_intercept(yield_bu_acre, x)) AS intercept,
           CASE WHEN min(yield_bu_acre) < max(yield_bu_acre) THEN if(flat, 0, regr_r2(yield_bu_acre, x)) END AS r2
    FROM features JOIN county_soybeans USING (county_id, year)
    WHERE yield_bu_acre IS NOT NULL
    GROUP BY county_id, feature
    HAVING count(*) >= 5
)
SELECT county_id, feature,
       (row_number() OVER (PARTITION BY county_id ORDER BY round(r2, 9) DESC NULLS LAST, feature))::INT AS position,
       n_obs, coef, intercept, r2
FROM lines
