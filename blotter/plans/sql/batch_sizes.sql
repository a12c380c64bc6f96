SELECT CAST(('0x' || substr(md5('42:' || line), 1, 8)) AS BIGINT) * 5 // 4294967296 AS batch, count(*) AS n FROM incident_lines GROUP BY 1
