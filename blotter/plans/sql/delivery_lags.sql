WITH deliveries AS (
    SELECT file_name, CAST(landed_at AS TIMESTAMP) AS landed_at, count(*) AS n_rows
    FROM incident_lines GROUP BY 1, 2
)
SELECT file_name, landed_at, TRY_CAST(regexp_extract(file_name, '^drop/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS feed_day, n_rows,
       CAST(floor((epoch(landed_at) - epoch(CAST(TRY_CAST(regexp_extract(file_name, '^drop/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS TIMESTAMP))) / 3600) AS BIGINT) AS lag_hours,
       landed_at > min(landed_at) OVER (PARTITION BY file_name) AS redelivery
FROM deliveries
