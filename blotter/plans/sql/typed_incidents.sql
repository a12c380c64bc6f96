WITH incident_fields AS (
    SELECT file_name, line_no, CAST(landed_at AS TIMESTAMP) AS landed_at, line,
           CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM incident_lines
),
incidents AS (
    SELECT file_name, line_no, landed_at, f[1] AS cdatetime, f[2] AS address,
           f[3] AS district, f[4] AS beat, f[5] AS grid, f[6] AS crimedescr,
           f[7] AS ucr_ncic_code, f[8] AS latitude, f[9] AS longitude
    FROM incident_fields
    WHERE len(f) >= 9
)
SELECT file_name, line_no, landed_at, CASE WHEN regexp_matches(coalesce(cdatetime, ''), '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$') THEN TRY(make_timestamp(2000 + CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).y AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mo AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).d AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).h AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mi AS INT), 0)) END AS event_time,
       district, ucr_ncic_code, CASE WHEN regexp_matches(coalesce(latitude, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_matches(coalesce(longitude, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(longitude AS DOUBLE) END AS longitude
FROM incidents
