-- uses: county_current_lines
SELECT county_id, year, list_avg(t.readings[7:8]) AS temp_ja, list_avg(p.readings[7:8]) AS prec_ja,
       prec_ja * prec_ja AS prec_ja_sq, p.readings[6] AS prec_jun
FROM county_current_lines t JOIN county_current_lines p USING (county_id, year)
WHERE t.element = 'temperature' AND p.element = 'precipitation'
