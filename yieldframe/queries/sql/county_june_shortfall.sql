-- uses: county_season_weather
SELECT county_id, year, prec_jun, avg(prec_jun) OVER own AS mean_jun,
       CASE WHEN count(prec_jun) OVER own = count(*) OVER own THEN quantile_cont(prec_jun, 0.1) OVER own END AS p10_jun,
       if(prec_jun <= p10_jun + 1e-12, mean_jun - prec_jun, 0) AS jun_shortfall
FROM county_season_weather
WINDOW own AS (PARTITION BY county_id)
