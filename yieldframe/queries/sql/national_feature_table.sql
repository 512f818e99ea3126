-- uses: state_feature_rows, national_yield
WITH weighted AS (
    SELECT *, 'weighted' AS method, harvest_ha AS weight FROM state_feature_rows
    UNION ALL
    SELECT *, 'equal', 1 FROM state_feature_rows
), yearly AS (
    SELECT method, year, CASE WHEN count(weight) = count(*) THEN nullif(sum(weight), 0) END AS total,
           sum(jun_shortfall * weight) / total AS jun_shortfall, sum(temp_ja * weight) / total AS temp_ja,
           sum(prec_ja * weight) / total AS prec_ja,
           coalesce(sum(acres_harvested), 0) AS harvest_total_acres, coalesce(sum(weight), 0) AS harvest_total_ha
    FROM weighted
    GROUP BY method, year
)
SELECT method, year, yield_bu_acre, yield_t_ha, year - 1987 AS trend, jun_shortfall, temp_ja, prec_ja,
       prec_ja * prec_ja AS prec_ja_sq, (year = 2003)::INT AS dummy_2003, harvest_total_acres, harvest_total_ha
FROM yearly LEFT JOIN national_yield USING (year)
