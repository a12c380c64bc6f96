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
both_sources AS (
    SELECT cdatetime, ucr_ncic_code, latitude, longitude FROM incident_archive
    UNION ALL
    SELECT cdatetime, ucr_ncic_code, latitude, longitude FROM incidents
),
typed AS (
    SELECT row_number() OVER () AS id, ucr_ncic_code,
           CASE WHEN regexp_matches(coalesce(cdatetime, ''), '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$') THEN TRY(make_timestamp(2000 + CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).y AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mo AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).d AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).h AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mi AS INT), 0)) END AS t,
           CASE WHEN regexp_matches(coalesce(latitude, ''), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(latitude AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(coalesce(longitude, ''), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(longitude AS DOUBLE) END AS lon
    FROM both_sources
),
located AS (
    SELECT c.category, t.id, epoch(t.t) AS t, radians(t.lat) AS lat, radians(t.lon) AS lon
    FROM typed t JOIN (SELECT DISTINCT code, category FROM codes) c ON t.ucr_ncic_code = c.code
    WHERE t.t IS NOT NULL AND t.lat <> 0 AND t.lon <> 0 AND abs(t.lat) <= 90 AND abs(t.lon) <= 180
),
repeats AS (
    SELECT DISTINCT a.category, a.id
    FROM located a JOIN located b ON a.category = b.category AND b.t < a.t AND b.t >= a.t - 168 * 3600
    WHERE abs(a.lat - b.lat) < 0.0001
      AND 2 * 6371000 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2)
          + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) <= 100
)
SELECT l.category, count(*) AS n, count(r.id) AS n_repeat, count(r.id) / count(*) AS share
FROM located l LEFT JOIN repeats r USING (category, id)
GROUP BY l.category
