SELECT line_no, split_part(line, chr(9), 1) AS code FROM code_lines WHERE length(line) > 0
