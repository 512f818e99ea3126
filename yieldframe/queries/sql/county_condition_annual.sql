-- uses: county_condition_weekly
WITH midsummer AS (
    SELECT county_id, year, avg(ge) AS gex_ja_mean, min(ge) AS gex_ja_min, avg(fair) AS fair_ja_mean,
           max(pvp) AS pvp_ja_max, avg(cond_index) AS cond_index_ja_mean
    FROM county_condition_weekly
    WHERE week BETWEEN 27 AND 35
    GROUP BY ALL
), single_weeks AS (
    SELECT county_id, year, sum(if(week = 31, ge, 0)) AS gex_week31,
           sum(CASE week WHEN 35 THEN ge WHEN 24 THEN -ge ELSE 0 END) AS gex_trend
    FROM county_condition_weekly
    GROUP BY ALL
)
SELECT * FROM midsummer JOIN single_weeks USING (county_id, year)
