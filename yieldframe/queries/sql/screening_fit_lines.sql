-- uses: screening_points
WITH ends AS (
    SELECT feature, variant, min(x) AS x0, max(x) AS x1, arg_min(fitted_yield, x) AS y0, arg_max(fitted_yield, x) AS y1
    FROM screening_points
    GROUP BY ALL
), steps AS (
    SELECT *, unnest(range(100))::INT AS step FROM ends
)
SELECT feature, variant, step, x0 + step * (x1 - x0) / 99 AS x, y0 + step * (y1 - y0) / 99 AS fitted_yield FROM steps
