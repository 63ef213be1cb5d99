SELECT line_id, fields[1] AS report_id,
       TRY_CAST(fields[2] AS DOUBLE) AS lat,
       TRY_CAST(fields[3] AS DOUBLE) AS lon,
       CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
            THEN TRY_CAST(fields[4] AS INTEGER) END AS severity,
       fields[5] AS damage_type, fields[6] AS source, fields[7] AS timestamp
FROM (
    SELECT line_id,
           list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                          lambda field: nullif(trim(field, '"'), '')) AS fields
    FROM report_lines
    WHERE trim(line) <> '' AND line <> 'report_id,lat,lon,severity,damage_type,source,timestamp'
)
