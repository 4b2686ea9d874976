-- One row per index:value pair of every LIBSVM line (0-based index).
WITH t AS (
    SELECT line_no, string_split_regex(trim(line), ' +') AS tok FROM svm_lines
    WHERE trim(line) <> '' AND NOT starts_with(line, '#')
)
SELECT line_no, CAST(tok[1] AS DOUBLE) AS label,
       CAST(split_part(p, ':', 1) AS INTEGER) - 1 AS index, CAST(split_part(p, ':', 2) AS DOUBLE) AS value
FROM (SELECT line_no, tok, unnest(tok[2:]) AS p FROM t)
