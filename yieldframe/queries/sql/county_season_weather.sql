-- uses: stream_season_weather
SELECT * FROM stream_season_weather WHERE year BETWEEN 1988 AND 2024
