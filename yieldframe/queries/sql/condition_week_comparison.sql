-- uses: county_condition_weekly
SELECT w.county_id, w.year, w.week, w.ge, w.ge - any_value(b.ge) AS week_change,
       w.ge - max(p.ge) FILTER (p.year = w.year - 1) AS year_change,
       avg(p.ge) AS five_year_mean, count(p.ge) AS n_prior_years
FROM county_condition_weekly w
LEFT JOIN county_condition_weekly b ON b.county_id = w.county_id AND b.year = w.year AND b.week = w.week - 1
LEFT JOIN county_condition_weekly p ON p.county_id = w.county_id AND p.week = w.week AND w.year - p.year BETWEEN 1 AND 5
GROUP BY w.county_id, w.year, w.week, w.ge
