-- uses: county_condition_weekly
WITH calendar AS (
    SELECT *, unnest(range(24, 36))::INT AS week
    FROM (SELECT DISTINCT county_id, year FROM county_condition_weekly WHERE week BETWEEN 27 AND 35)
)
SELECT c.county_id, c.year, c.week,
       if(a.week < b.week, a.ge + (b.ge - a.ge) * (c.week - a.week) / (b.week - a.week), coalesce(a.ge, b.ge)) AS ge,
       CASE WHEN a.week = b.week THEN 'reported' WHEN a.week < b.week THEN 'interpolated' ELSE 'carried' END AS origin
FROM calendar c
ASOF LEFT JOIN county_condition_weekly a ON c.county_id = a.county_id AND c.year = a.year AND c.week >= a.week
ASOF LEFT JOIN county_condition_weekly b ON c.county_id = b.county_id AND c.year = b.year AND c.week <= b.week
