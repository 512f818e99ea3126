-- uses: condition_gap_fill, county_detrended_yield
WITH RECURSIVE curves AS (
    SELECT county_id, year, district_id, list(ge ORDER BY week) AS curve
    FROM condition_gap_fill JOIN counties USING (county_id)
    GROUP BY ALL
), pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, a.county_id, a.year, b.county_id AS match_county_id, b.year AS match_year,
           a.curve, b.curve AS match_curve
    FROM curves a JOIN curves b ON b.year < a.year AND (a.county_id = b.county_id OR a.district_id = b.district_id)
), paths AS (
    -- The least cost of reaching week i of one curve and week j of the other.
    -- A step enters row i + 1, straight or diagonally, and walks along it.
    SELECT pair, 0 AS i, 0 AS j, 0::DOUBLE AS cost FROM pairs
    UNION ALL
    SELECT pair, i + 1, j + walk, min(cost + list_sum(
        list_transform(match_curve[j + enter:j + walk], lambda ge: pow(ge - curve[i + 1], 2))))
    FROM paths JOIN pairs USING (pair), (VALUES (0), (1)) entries(enter), range(6) walks(walk)
    WHERE i < 12 AND walk >= enter AND j + enter >= 1 AND j + walk <= 12 AND j + enter >= i - 1 AND j + walk <= i + 3
    GROUP BY ALL
)
SELECT p.county_id, p.year,
       row_number() OVER (PARTITION BY p.county_id, p.year
                          ORDER BY round(sqrt(cost), 9), match_year, match_county_id)::INT AS position,
       match_county_id, match_year, sqrt(cost) AS distance, deviation
FROM pairs p JOIN paths USING (pair)
LEFT JOIN county_detrended_yield d ON d.county_id = match_county_id AND d.year = match_year
WHERE i = 12 AND j = 12
QUALIFY position <= 3
