WITH code_fields AS (
    SELECT line_no, line,
           CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
    FROM code_lines
    WHERE length(line) > 0
),
codes AS (
    SELECT line_no, f[1] AS code, f[2] AS code2, f[3] AS category,
           f[4] AS subcategory, f[5] AS level
    FROM code_fields
    WHERE len(f) >= 5
),
incident_fields AS (
    SELECT file_name, line_no, CAST(landed_at AS TIMESTAMP) AS landed_at, line,
           CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM incident_lines
),
flagged AS (
    SELECT file_name, len(f) >= 9 AS loaded,
           len(f) >= 9 AND NOT EXISTS (SELECT 1 FROM codes c WHERE c.code = f[7]) AS unmatched,
           landed_at
    FROM incident_fields
)
SELECT TRY_CAST(regexp_extract(file_name, '^drop/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS feed_day, count(DISTINCT (file_name, landed_at)) AS n_deliveries,
       count(*) AS n_rows, count(*) FILTER (WHERE NOT loaded) AS n_malformed,
       count(*) FILTER (WHERE unmatched) AS n_unmatched,
       count(*) FILTER (WHERE NOT loaded) / count(*) AS malformed_share,
       count(*) FILTER (WHERE unmatched) / count(*) AS unmatched_share
FROM flagged GROUP BY 1
