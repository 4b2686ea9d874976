-- Lines containing 'the' as a case-sensitive substring.
SELECT line_no, line FROM log_lines WHERE contains(line, 'the')
