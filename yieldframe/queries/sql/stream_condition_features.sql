-- uses: county_condition_long
WITH weeks AS (
    SELECT county_id, year, week,
           coalesce(avg(pct) FILTER (label IN ('EXCELLENT', 'GOOD')), 0) AS ge,
           coalesce(avg(pct) FILTER (label = 'FAIR'), 0) AS fair,
           coalesce(avg(pct) FILTER (label IN ('POOR', 'VERY POOR')), 0) AS pvp
    FROM (SELECT DISTINCT * FROM county_condition_long)
    WHERE label IN ('EXCELLENT', 'GOOD', 'FAIR', 'POOR', 'VERY POOR')
    GROUP BY ALL
), midsummer AS (
    SELECT county_id, year, avg(ge) AS gex_ja_mean, min(ge) AS gex_ja_min, avg(fair) AS fair_ja_mean,
           max(pvp) AS pvp_ja_max, avg((5 * ge + 3 * fair + pvp) / 100) AS cond_index_ja_mean
    FROM weeks
    WHERE week BETWEEN 27 AND 35
    GROUP BY ALL
), single_weeks AS (
    SELECT county_id, year, sum(if(week = 31, ge, 0)) AS gex_week31,
           sum(CASE week WHEN 35 THEN ge WHEN 24 THEN -ge ELSE 0 END) AS gex_trend
    FROM weeks
    GROUP BY ALL
)
SELECT * FROM midsummer JOIN single_weeks USING (county_id, year)
