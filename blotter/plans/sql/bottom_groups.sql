WITH kept AS (
    SELECT line_no, split_part(line, chr(9), 1) AS code
    FROM code_lines
    WHERE length(line) > 0
),
prefixed AS (
    SELECT line_no, code, substr(code, 1, 2) AS prefix FROM kept WHERE length(code) >= 2
),
sizes AS (
    SELECT prefix, count(*) AS n FROM prefixed GROUP BY prefix
)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n, prefix) AS rank, prefix, n FROM sizes) WHERE rank <= 3
