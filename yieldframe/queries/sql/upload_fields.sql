WITH files AS (
    SELECT upload_id, farm_id, list_transform(
        list_filter(regexp_split_to_array(coalesce(body, ''), '\r?\n'),
                    lambda line: regexp_matches(line, '[^\t-\r\x{85}\pZ]')),
        lambda line: list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                                    lambda field: replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'))
    ) AS lines
    FROM panel_uploads
)
SELECT upload_id, farm_id, coalesce(lines[1], []) AS header, lines[2:] AS records,
       list_sort(list_filter(
           ['state', 'year', 'yield_bu_acre', 'trend', 'jun_shortfall', 'temp_JA', 'prec_JA', 'prec_JA_sq',
            'dummy_2003', 'acres_harvested', 'harvest_ha'],
           lambda name: NOT list_contains(coalesce(lines[1], []), name))) AS absent
FROM files
