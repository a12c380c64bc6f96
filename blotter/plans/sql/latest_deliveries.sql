WITH newest AS (
    SELECT file_name, max(landed_at) AS landed_at FROM incident_lines GROUP BY file_name
),
latest AS (
    SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line,
           CAST(l.landed_at AS TIMESTAMP) AS landed_at
    FROM incident_lines l JOIN newest n USING (file_name, landed_at)
)
SELECT file_name, line_no, line, landed_at FROM latest
