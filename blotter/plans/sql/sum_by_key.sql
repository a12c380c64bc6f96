SELECT ucr_ncic_code, CAST(sum(1) AS BIGINT) AS n FROM incident_archive GROUP BY ucr_ncic_code
