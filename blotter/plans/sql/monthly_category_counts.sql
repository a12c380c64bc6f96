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
newest AS (
    SELECT file_name, max(landed_at) AS landed_at FROM incident_lines GROUP BY file_name
),
latest AS (
    SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line,
           CAST(l.landed_at AS TIMESTAMP) AS landed_at
    FROM incident_lines l JOIN newest n USING (file_name, landed_at)
),
incident_fields AS (
    SELECT file_name, line_no, CAST(landed_at AS TIMESTAMP) AS landed_at, line,
           CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM latest
),
incidents AS (
    SELECT file_name, line_no, landed_at, f[1] AS cdatetime, f[2] AS address,
           f[3] AS district, f[4] AS beat, f[5] AS grid, f[6] AS crimedescr,
           f[7] AS ucr_ncic_code, f[8] AS latitude, f[9] AS longitude
    FROM incident_fields
    WHERE len(f) >= 9
),
events AS (
    SELECT strftime(CASE WHEN regexp_matches(coalesce(cdatetime, ''), '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$') THEN TRY(make_timestamp(2000 + CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).y AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mo AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).d AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).h AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mi AS INT), 0)) END, '%Y-%m') AS month, ucr_ncic_code, 1 AS archived
    FROM incident_archive
    UNION ALL
    SELECT strftime(CASE WHEN regexp_matches(coalesce(cdatetime, ''), '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$') THEN TRY(make_timestamp(2000 + CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).y AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mo AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).d AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).h AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mi AS INT), 0)) END, '%Y-%m') AS month, ucr_ncic_code, 0 AS archived
    FROM incidents
)
SELECT e.month, c.category, count(*) AS n, CAST(sum(e.archived) AS BIGINT) AS from_archive
FROM events e JOIN codes c ON e.ucr_ncic_code = c.code
WHERE e.month IS NOT NULL
GROUP BY e.month, c.category
