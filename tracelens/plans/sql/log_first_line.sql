-- The line with the smallest line_no.
SELECT line_no, line FROM log_lines ORDER BY line_no LIMIT 1
