-- uses: panel_first_rows
WITH numbered AS (
    SELECT year, farm_id, state, yield_bu_acre, count(*) OVER () AS total_rows,
           row_number() OVER (ORDER BY year, farm_id) AS head, total_rows + 1 - head AS tail
    FROM panel_first_rows
)
SELECT side, place::INT AS position, year, farm_id, state, yield_bu_acre, total_rows
FROM numbered UNPIVOT (place FOR side IN (head, tail))
WHERE place <= 5
