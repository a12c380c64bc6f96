SELECT line_no, line FROM code_lines WHERE length(line) > 0
