-- uses: county_condition_weekly, county_detrended_yield
SELECT state, week, count(*) AS n_obs,
       CASE WHEN min(ge) < max(ge) THEN regr_slope(deviation, ge) END AS coef,
       CASE WHEN min(ge) < max(ge) THEN regr_intercept(deviation, ge) END AS intercept,
       CASE WHEN min(ge) < max(ge) AND min(deviation) < max(deviation) THEN regr_r2(deviation, ge) END AS r2
FROM county_condition_weekly JOIN county_detrended_yield USING (county_id, year) JOIN counties USING (county_id)
GROUP BY state, week
HAVING count(*) >= 5
