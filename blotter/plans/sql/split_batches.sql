SELECT file_name, line_no, line, CAST(landed_at AS TIMESTAMP) AS landed_at, CAST(('0x' || substr(md5('42:' || line), 1, 8)) AS BIGINT) * 5 // 4294967296 AS batch FROM incident_lines
