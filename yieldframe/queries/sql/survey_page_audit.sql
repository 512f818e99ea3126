-- uses: page_contents
WITH checked AS (
    SELECT *, CASE WHEN failure IS NULL AND len(records) > 0 THEN nullif(array_to_string(list_filter(
        ['year', 'reference_period_desc', 'state_alpha', 'unit_desc', 'Value'],
        lambda field: list_count(list_transform(records, lambda record: json_extract_string(record, '$.' || field))) = 0
    ), ','), '') END AS missing_fields
    FROM page_contents
)
SELECT page_id, request_id, page_no,
       CASE WHEN failure IS NOT NULL THEN failure
            WHEN len(records) = 0 THEN 'empty'
            WHEN missing_fields IS NOT NULL THEN 'missing_fields'
            ELSE 'ok'
       END AS status,
       missing_fields,
       CASE WHEN failure IS NULL THEN len(records) END AS n_records,
       bool_and(failure IS NOT NULL) OVER (PARTITION BY request_id, page_no) AS needs_refetch
FROM checked
