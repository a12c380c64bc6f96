WITH newest AS (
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
timed AS (
    SELECT TRY_CAST(regexp_extract(file_name, '^drop/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS feed_day, CAST(CASE WHEN regexp_matches(coalesce(cdatetime, ''), '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$') THEN TRY(make_timestamp(2000 + CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).y AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mo AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).d AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).h AS INT), CAST(regexp_extract(cdatetime, '^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$', ['mo', 'd', 'y', 'h', 'mi']).mi AS INT), 0)) END AS DATE) AS event_date FROM incidents
)
SELECT feed_day, count(*) AS n, count(*) FILTER (WHERE event_date IS NULL) AS n_untimed,
       count(*) FILTER (WHERE event_date < feed_day) AS n_late,
       CAST(max(CASE WHEN event_date < feed_day THEN feed_day - event_date END) AS INT) AS max_lag_days
FROM timed GROUP BY feed_day
