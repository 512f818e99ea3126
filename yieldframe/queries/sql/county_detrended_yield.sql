-- uses: county_soybeans
WITH lines AS (
    SELECT county_id, regr_slope(yield_bu_acre, year) AS slope, regr_intercept(yield_bu_acre, year) AS intercept
    FROM county_soybeans
    WHERE year <= 2019
    GROUP BY county_id
    HAVING count(yield_bu_acre) >= 5
)
SELECT county_id, year, yield_bu_acre, slope, intercept + slope * year AS trend_yield,
       yield_bu_acre - trend_yield AS deviation
FROM county_soybeans JOIN lines USING (county_id)
WHERE yield_bu_acre IS NOT NULL
