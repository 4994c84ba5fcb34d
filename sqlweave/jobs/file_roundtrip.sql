SELECT * FROM spend_lines
