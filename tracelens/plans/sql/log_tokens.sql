-- One row per space-separated token with its 0-based position.
SELECT line_no, CAST(pos - 1 AS INTEGER) AS pos, tokens[pos] AS token
FROM (SELECT line_no, string_split(line, ' ') AS tokens FROM log_lines) t,
     range(1, len(tokens) + 1) r(pos)
