SELECT 'code_lines' AS table_name, count(*) AS n FROM code_lines
UNION ALL
SELECT 'incident_lines' AS table_name, count(*) AS n FROM incident_lines
