-- uses: county_condition_weekly, county_soybeans
SELECT if(grouping(c.state) = 0, 'state', 'nation') AS level, coalesce(c.state, 'US') AS state, w.year, week,
       count(*) AS n_counties, sum(harvest_ha) AS weight_ha,
       weighted_avg(ge, harvest_ha) AS ge, weighted_avg(fair, harvest_ha) AS fair,
       weighted_avg(pvp, harvest_ha) AS pvp, weighted_avg(cond_index, harvest_ha) AS cond_index
FROM county_condition_weekly w
ASOF JOIN (SELECT * FROM county_soybeans WHERE harvest_ha > 0) a ON w.county_id = a.county_id AND w.year > a.year
JOIN counties c ON w.county_id = c.county_id
GROUP BY w.year, week, ROLLUP (c.state)
