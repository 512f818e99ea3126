-- uses: state_condition_long
SELECT state, year, week,
       coalesce(avg(pct) FILTER (label IN ('EXCELLENT', 'GOOD')), 0) AS ge,
       coalesce(avg(pct) FILTER (label = 'FAIR'), 0) AS fair,
       coalesce(avg(pct) FILTER (label IN ('POOR', 'VERY POOR')), 0) AS pvp
FROM state_condition_long
WHERE label IN ('EXCELLENT', 'GOOD', 'FAIR', 'POOR', 'VERY POOR')
GROUP BY ALL
