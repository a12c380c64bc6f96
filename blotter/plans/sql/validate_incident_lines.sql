WITH incident_fields AS (
    SELECT file_name, line_no, CAST(landed_at AS TIMESTAMP) AS landed_at, line,
           CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM incident_lines
)
SELECT file_name, line_no, landed_at, line, CAST(len(f) AS INT) AS fields,
       CASE WHEN length(line) = 0 THEN 'empty' ELSE 'few_fields' END AS reason
FROM incident_fields
WHERE len(f) < 9
