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
daily AS (
    SELECT TRY_CAST(regexp_extract(i.file_name, '^drop/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS feed_day, i.district, c.category, count(*) AS n
    FROM incidents i JOIN codes c ON i.ucr_ncic_code = c.code
    GROUP BY 1, 2, 3
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS feed_day
    FROM (SELECT TRY_CAST(regexp_extract(file_name, '^drop/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS d FROM incident_lines)
),
filled AS (
    SELECT c.feed_day, g.district, g.category, coalesce(d.n, 0) AS n
    FROM calendar c CROSS JOIN (SELECT DISTINCT district, category FROM daily) g
    LEFT JOIN daily d ON d.feed_day = c.feed_day AND d.district = g.district AND d.category = g.category
),
framed AS (
    SELECT *, sum(n) OVER w AS s, sum(n * n) OVER w AS q, count(*) OVER w AS days
    FROM filled
    WINDOW w AS (PARTITION BY district, category ORDER BY feed_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT feed_day, district, category, n, s / 28 AS mean_before
FROM framed
WHERE days = 28 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
