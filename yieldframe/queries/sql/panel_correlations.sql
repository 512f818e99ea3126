-- uses: panel_first_rows, county_condition_annual
WITH rated AS (
    SELECT * FROM panel_first_rows LEFT JOIN county_condition_annual USING (county_id, year)
), cells AS (
    SELECT row_id, name, x FROM rated UNPIVOT INCLUDE NULLS (x FOR name IN (
        yield_bu_acre, trend, jun_shortfall, temp_ja, prec_ja,
        gex_ja_mean, gex_ja_min, fair_ja_mean, pvp_ja_max, cond_index_ja_mean, gex_week31, gex_trend))
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS n_pairs,
       nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name < b.name
GROUP BY ALL
