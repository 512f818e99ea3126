-- uses: county_condition_annual
WITH weeks AS (
    SELECT county_id, year, cutoff_month, week, coalesce(avg(pct) FILTER (label IN ('EXCELLENT', 'GOOD')), 0) AS ge
    FROM (SELECT *, unnest([8, 9, 10]) AS cutoff_month FROM county_rating_records)
    WHERE label IN ('EXCELLENT', 'GOOD', 'FAIR', 'POOR', 'VERY POOR') AND week BETWEEN 27 AND 35
      AND load_time < make_date(year, cutoff_month, 1)
    GROUP BY ALL
)
SELECT county_id, year, cutoff_month, count(*) AS n_weeks, avg(ge) AS gex_ja_mean, min(ge) AS gex_ja_min,
       any_value(final.gex_ja_min) AS final_gex_ja_min
FROM weeks JOIN county_condition_annual final USING (county_id, year)
GROUP BY county_id, year, cutoff_month
