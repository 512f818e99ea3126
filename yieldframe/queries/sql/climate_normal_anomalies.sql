-- uses: county_current_readings
WITH normals AS (
    SELECT county_id, element, month, avg(reading) AS normal,
           CASE WHEN count(DISTINCT reading) >= 2 THEN stddev_samp(reading) END AS spread
    FROM county_current_readings
    WHERE year BETWEEN 1988 AND 2019
    GROUP BY ALL
)
SELECT county_id, element, year, month, reading, normal, reading - normal AS anomaly, anomaly / spread AS z_score
FROM county_current_readings LEFT JOIN normals USING (county_id, element, month)
WHERE reading IS NOT NULL
