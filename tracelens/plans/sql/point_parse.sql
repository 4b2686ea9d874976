-- Label and 16 features of every line with exactly 17 decimal tokens.
WITH t AS (SELECT line_no, string_split(line, ' ') AS tok FROM point_lines)
SELECT line_no, CAST(tok[1] AS DOUBLE) AS label,
       list_transform(tok[2:17], lambda x: CAST(x AS DOUBLE)) AS features
FROM t
WHERE len(tok) = 17
  AND list_bool_and(list_transform(tok, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
