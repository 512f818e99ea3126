-- uses: page_contents
WITH elements AS MATERIALIZED (
    SELECT fetched_at::DATE AS fetch_day, page_id, generate_subscripts(records, 1) AS place, unnest(records) AS record
    FROM page_contents
    WHERE failure IS NULL
), days AS (
    SELECT fetch_day, count(*) AS n_fetched FROM elements GROUP BY ALL
), present AS MATERIALIZED (
    SELECT fetch_day, page_id, place, entry.key AS field,
           arg_max(CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                        WHEN entry.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(entry.type)
                        ELSE 'number' END, entry.id) AS json_type
    FROM elements, json_each(record) entry
    GROUP BY ALL
), first_types AS (
    SELECT field, json_type, n_fetched, count(*) AS n
    FROM present JOIN days USING (fetch_day)
    WHERE fetch_day = (SELECT min(fetch_day) FROM days) AND json_type <> 'null'
    GROUP BY ALL
), expected AS (
    SELECT field, first(json_type ORDER BY n DESC, json_type) AS expected_type
    FROM first_types
    GROUP BY field, n_fetched
    HAVING 2 * sum(n) > n_fetched
), absent AS (
    SELECT fetch_day, page_id, place, field FROM elements, expected
    EXCEPT
    SELECT fetch_day, page_id, place, field FROM present
)
SELECT fetch_day, field, json_type, expected_type,
       CASE WHEN expected_type IS NULL THEN 'new' WHEN json_type IN ('absent', 'null') THEN 'lost'
            WHEN json_type <> expected_type THEN 'retyped' ELSE 'same' END AS status,
       count(*) AS n_records, count(*) / any_value(n_fetched) AS share,
       count(DISTINCT page_id) AS n_pages, min(page_id) AS first_page_id
FROM (FROM present UNION ALL SELECT *, 'absent' FROM absent)
JOIN days USING (fetch_day)
LEFT JOIN expected USING (field)
GROUP BY ALL
