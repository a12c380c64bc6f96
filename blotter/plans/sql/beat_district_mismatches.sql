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
SELECT district, count(*) AS n,
       count(*) FILTER (WHERE substr(beat, 1, 1) <> district) AS n_mismatched
FROM incidents
WHERE regexp_full_match(district, '[0-9]') AND regexp_full_match(beat, '[0-9][A-Za-z]')
GROUP BY district
