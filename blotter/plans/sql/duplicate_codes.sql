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
)
SELECT code, count(*) AS n_lines, count(DISTINCT category) AS n_categories,
       string_agg(DISTINCT category, '|' ORDER BY category) AS categories
FROM codes GROUP BY code HAVING count(*) >= 2
