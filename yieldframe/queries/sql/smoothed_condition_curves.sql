-- uses: county_condition_weekly
WITH RECURSIVE reports AS (
    SELECT county_id, year, week, ge, min(week) OVER season AS first_week, max(week) OVER season AS last_week
    FROM county_condition_weekly
    WHERE week BETWEEN 1 AND 53
    WINDOW season AS (PARTITION BY county_id, year)
), forwards AS (
    SELECT county_id, year, week, last_week, ge, ge AS level, 9::DOUBLE AS doubt FROM reports WHERE week = first_week
    UNION ALL
    SELECT f.county_id, f.year, f.week + 1, f.last_week, r.ge,
           coalesce((9 * level + (doubt + 4) * r.ge) / (doubt + 13), level),
           if(r.ge IS NULL, doubt + 4, 9 * (doubt + 4) / (doubt + 13))
    FROM forwards f LEFT JOIN reports r ON r.county_id = f.county_id AND r.year = f.year AND r.week = f.week + 1
    WHERE f.week < f.last_week
), backwards AS (
    SELECT *, level AS final_level, doubt AS final_doubt FROM forwards WHERE week = last_week
    UNION ALL
    SELECT f.*, (4 * f.level + f.doubt * final_level) / (f.doubt + 4),
           f.doubt + pow(f.doubt / (f.doubt + 4), 2) * (final_doubt - f.doubt - 4)
    FROM backwards b JOIN forwards f ON f.county_id = b.county_id AND f.year = b.year AND f.week = b.week - 1
)
SELECT county_id, year, week, ge, level AS filtered, sqrt(doubt) AS filtered_sd,
       final_level AS smoothed, sqrt(final_doubt) AS smoothed_sd
FROM backwards
