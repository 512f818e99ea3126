WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS page FROM survey_pages
)
SELECT page_id, request_id, page_no, fetched_at, json_extract(page, '$.data[*]') AS records,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(page, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN len(list_filter(json_type(page, '$.data[*]'), lambda kind: kind <> 'OBJECT')) > 0 THEN 'no_data'
       END AS failure
FROM parsed
