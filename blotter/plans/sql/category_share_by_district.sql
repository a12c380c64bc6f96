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
counts AS (
    SELECT a.district, c.category, count(*) AS n
    FROM incident_archive a JOIN codes c ON a.ucr_ncic_code = c.code
    GROUP BY a.district, c.category
)
SELECT district, category, n, CAST(sum(n) OVER (PARTITION BY district) AS BIGINT) AS district_n,
       n / sum(n) OVER (PARTITION BY district) AS share
FROM counts
