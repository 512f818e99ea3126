-- uses: county_soybeans
WITH RECURSIVE yields AS (
    SELECT county_id, year, yield_bu_acre AS y, row_number() OVER (PARTITION BY county_id ORDER BY year) AS place,
           count(*) OVER (PARTITION BY county_id) AS n
    FROM county_soybeans
    WHERE yield_bu_acre IS NOT NULL
), lines AS MATERIALIZED (
    SELECT a.county_id, a.n, a.place AS first_place, b.place AS last_place, a.year AS first_year, b.year AS last_year,
           count(*) AS n_obs, regr_slope(r.y, r.year) AS slope, regr_intercept(r.y, r.year - a.year) AS start_yield,
           greatest(regr_syy(r.y, r.year) - regr_slope(r.y, r.year) * regr_sxy(r.y, r.year), 0) AS sse
    FROM yields a
    JOIN yields b ON b.county_id = a.county_id AND b.place >= a.place + 4
    JOIN yields r ON r.county_id = a.county_id AND r.place BETWEEN a.place AND b.place
    GROUP BY a.county_id, a.n, a.place, b.place, a.year, b.year
), splits AS (
    -- Every way to cut the first rows of a county into segments.
    SELECT county_id, n, 2 * ln(n) * sse / (n - 2) AS penalty,
           0::BIGINT AS done, []::BIGINT[] AS starts, -penalty AS cost
    FROM lines
    WHERE n_obs = n
    UNION ALL
    SELECT s.county_id, s.n, penalty, last_place, list_append(starts, first_place), cost + penalty + sse
    FROM splits s JOIN lines l ON l.county_id = s.county_id AND first_place = done + 1
), tied AS (
    SELECT * FROM splits WHERE done = n QUALIFY cost <= min(cost) OVER (PARTITION BY county_id) + 1e-7
), best AS (
    SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY county_id ORDER BY len(starts), starts) = 1
), segments AS (
    SELECT county_id, generate_subscripts(starts, 1)::INT AS segment, unnest(starts) AS first_place,
           unnest(list_append(starts[2:], n + 1)) - 1 AS last_place
    FROM best
)
SELECT county_id, segment, first_year, last_year, n_obs, slope, sse, start_yield,
       start_yield - lag(start_yield) OVER w - lag(slope) OVER w * (first_year - lag(first_year) OVER w) AS jump
FROM segments JOIN lines USING (county_id, first_place, last_place)
WINDOW w AS (PARTITION BY county_id ORDER BY segment)
