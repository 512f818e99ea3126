-- uses: upload_fields
WITH texts AS (
    SELECT upload_id, farm_id, header, generate_subscripts(records, 1)::INT AS row_no,
           list_transform(unnest(records),
                          lambda field: regexp_replace(field, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS fields
    FROM upload_fields
    WHERE len(absent) = 0
), parsed AS (
    SELECT *, list_transform(
        fields,
        lambda field: CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
    ) AS numbers, numbers[list_position(header, 'year')] AS written_year
    FROM texts
)
SELECT upload_id, row_no, farm_id,
       nullif(upper(fields[list_position(header, 'state')]), '') AS state,
       CASE WHEN written_year = floor(written_year) AND written_year BETWEEN 0 AND 9999
            THEN written_year::INT END AS year,
       numbers[list_position(header, 'yield_bu_acre')] AS yield_bu_acre,
       numbers[list_position(header, 'trend')] AS trend,
       numbers[list_position(header, 'jun_shortfall')] AS jun_shortfall,
       numbers[list_position(header, 'temp_JA')] AS temp_ja,
       numbers[list_position(header, 'prec_JA')] AS prec_ja,
       numbers[list_position(header, 'prec_JA_sq')] AS prec_ja_sq,
       numbers[list_position(header, 'dummy_2003')] AS dummy_2003,
       numbers[list_position(header, 'acres_harvested')] AS acres_harvested,
       numbers[list_position(header, 'harvest_ha')] AS harvest_ha
FROM parsed
