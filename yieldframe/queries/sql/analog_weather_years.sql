-- uses: county_season_weather, county_detrended_yield
WITH measures AS (
    UNPIVOT (SELECT * FROM county_season_weather WHERE temp_ja + prec_ja + prec_jun IS NOT NULL)
    ON temp_ja, prec_ja, prec_jun INTO NAME measure VALUE x
), spreads AS (
    SELECT county_id, measure, CASE WHEN count(DISTINCT x) >= 2 THEN stddev_samp(x) END AS spread
    FROM measures
    WHERE year <= 2019
    GROUP BY ALL
), distances AS (
    SELECT county_id, past.year, sqrt(sum(coalesce(((past.x - target.x) / spread) ^ 2, 0))) AS distance
    FROM measures past JOIN measures target USING (county_id, measure) JOIN spreads USING (county_id, measure)
    WHERE past.year <= 2019 AND target.year = 2020
    GROUP BY ALL
)
SELECT county_id, (row_number() OVER (PARTITION BY county_id ORDER BY round(distance, 9), year))::INT AS position,
       year AS analog_year, distance, deviation
FROM distances LEFT JOIN county_detrended_yield USING (county_id, year)
QUALIFY position <= 3
