WITH newest AS (
    SELECT file_name, max(landed_at) AS landed_at FROM incident_lines GROUP BY file_name
),
latest AS (
    SELECT DISTINCT ON (l.file_name, l.line_no) l.file_name, l.line_no, l.line
    FROM incident_lines l JOIN newest n USING (file_name, landed_at)
),
incident_fields AS (
    SELECT CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM latest
),
feed_counts AS (
    SELECT f[1] AS cdatetime, f[2] AS address, f[7] AS ucr_ncic_code, count(*) AS feed_n
    FROM incident_fields
    WHERE len(f) >= 9
    GROUP BY f[1], f[2], f[7]
),
archive_counts AS (
    SELECT cdatetime, address, ucr_ncic_code, count(*) AS archive_n
    FROM incident_archive
    GROUP BY cdatetime, address, ucr_ncic_code
)
SELECT a.cdatetime, a.address, a.ucr_ncic_code, a.archive_n, f.feed_n
FROM archive_counts a JOIN feed_counts f USING (cdatetime, address, ucr_ncic_code)
