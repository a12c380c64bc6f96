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
    SELECT f[2] AS address, count(*) AS feed_n
    FROM incident_fields
    WHERE len(f) >= 9 AND trim(f[2]) <> ''
    GROUP BY f[2]
),
archive_counts AS (
    SELECT address, count(*) AS archive_n
    FROM incident_archive
    WHERE trim(address) <> ''
    GROUP BY address
)
SELECT a.address, a.archive_n, f.feed_n
FROM archive_counts a JOIN feed_counts f USING (address)
