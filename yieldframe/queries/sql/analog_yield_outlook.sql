-- uses: county_condition_weekly, county_soybeans
WITH RECURSIVE reports AS MATERIALIZED (
    SELECT * FROM county_condition_weekly, (VALUES (28), (31), (35)) outlooks(as_of_week) WHERE week <= as_of_week
), calendar AS (
    SELECT *, unnest(range(24, as_of_week + 1))::INT AS week
    FROM (SELECT DISTINCT county_id, year, as_of_week FROM reports WHERE week >= 27)
), curves AS MATERIALIZED (
    SELECT c.county_id, c.year, c.as_of_week, district_id, list(
        if(a.week < b.week, a.ge + (b.ge - a.ge) * (c.week - a.week) / (b.week - a.week), coalesce(a.ge, b.ge))
        ORDER BY c.week) AS curve
    FROM calendar c JOIN counties USING (county_id)
    ASOF LEFT JOIN reports a
        ON c.county_id = a.county_id AND c.year = a.year AND c.as_of_week = a.as_of_week AND c.week >= a.week
    ASOF LEFT JOIN reports b
        ON c.county_id = b.county_id AND c.year = b.year AND c.as_of_week = b.as_of_week AND c.week <= b.week
    GROUP BY ALL
), pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, a.county_id, a.year, a.as_of_week, a.curve,
           b.county_id AS match_county_id, b.year AS match_year, b.curve AS match_curve
    FROM curves a JOIN curves b ON a.as_of_week = b.as_of_week AND b.year < a.year
    WHERE a.county_id = b.county_id OR a.district_id = b.district_id
), paths AS (
    -- The least cost of reaching week i of one curve and week j of the other.
    SELECT pair, 0 AS i, 0 AS j, 0::DOUBLE AS cost FROM pairs
    UNION ALL
    SELECT pair, i + 1, j + walk, min(cost + list_sum(
        list_transform(match_curve[j + enter:j + walk], lambda ge: pow(ge - curve[i + 1], 2))))
    FROM paths JOIN pairs USING (pair), (VALUES (0), (1)) entries(enter), range(6) walks(walk)
    WHERE i < len(curve) AND walk >= enter AND j + enter >= greatest(i - 1, 1) AND j + walk <= least(len(curve), i + 3)
    GROUP BY ALL
), matches AS (
    SELECT pairs.* FROM pairs JOIN paths USING (pair)
    WHERE i = len(curve) AND j = i
    QUALIFY row_number() OVER (PARTITION BY county_id, year, as_of_week
                               ORDER BY round(sqrt(cost), 9), match_year, match_county_id) <= 10
), trends AS MATERIALIZED (
    SELECT s.county_id, s.year, own.yield_bu_acre AS actual,
           regr_intercept(past.yield_bu_acre, past.year - s.year) AS trend_yield
    FROM (SELECT DISTINCT county_id, year FROM curves) s
    LEFT JOIN county_soybeans own USING (county_id, year)
    JOIN county_soybeans past ON past.county_id = s.county_id AND past.year < s.year
    GROUP BY ALL
    HAVING count(past.yield_bu_acre) >= 5
)
SELECT m.county_id, m.year, as_of_week, count(*) AS n_analogs, t.trend_yield,
       t.trend_yield + avg(a.actual - a.trend_yield) AS forecast, stddev_samp(a.actual - a.trend_yield) AS spread,
       t.actual, forecast - t.actual AS error
FROM matches m JOIN trends t USING (county_id, year)
JOIN trends a ON a.county_id = match_county_id AND a.year = match_year AND a.actual IS NOT NULL
GROUP BY m.county_id, m.year, as_of_week, t.trend_yield, t.actual
