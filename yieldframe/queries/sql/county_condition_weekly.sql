-- uses: county_condition_long
SELECT county_id, year, week,
       coalesce(avg(pct) FILTER (label IN ('EXCELLENT', 'GOOD')), 0) AS ge,
       coalesce(avg(pct) FILTER (label = 'FAIR'), 0) AS fair,
       coalesce(avg(pct) FILTER (label IN ('POOR', 'VERY POOR')), 0) AS pvp,
       (5 * ge + 3 * fair + pvp) / 100 AS cond_index, count(*) AS n_ratings
FROM county_condition_long
WHERE label IN ('EXCELLENT', 'GOOD', 'FAIR', 'POOR', 'VERY POOR')
GROUP BY county_id, year, week
