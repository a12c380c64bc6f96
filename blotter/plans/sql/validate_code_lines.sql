WITH code_fields AS (
    SELECT line_no, line,
           CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
    FROM code_lines
    WHERE length(line) > 0
)
SELECT line_no, line, CAST(len(f) AS INT) AS fields,
       CASE WHEN len(f) < 5 THEN 'few_fields' ELSE 'short_code' END AS reason
FROM code_fields
WHERE len(f) < 5 OR length(split_part(line, chr(9), 1)) < 2
