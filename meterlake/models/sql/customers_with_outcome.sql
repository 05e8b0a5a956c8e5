SELECT file_name, line_no, line_no % 5 = 0 AS held_out, line_text[-1]::INTEGER AS exited
FROM churn_lines
WHERE line_no > 1 AND regexp_full_match(line_text, '(("([^"]|"")*"|[^,"]*),){11}[01]')
