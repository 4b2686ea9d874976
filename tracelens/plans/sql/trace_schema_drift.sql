-- Per canonical counter name: spellings, files, layouts and positions.
WITH per_file AS (
    SELECT file_name, regexp_replace(arg_min(line, (line_no, landed_at, line)), '\r$', '') AS header FROM trace_file_lines GROUP BY file_name
),
names AS (
    SELECT file_name, header, trim(string_split(header, ',')[i + 1]) AS raw, i AS pos
    FROM per_file, range(1, len(string_split(header, ','))) r(i)
)
SELECT lower(replace(raw, '.', '_')) AS canonical,
       list_sort(list_distinct(list(raw))) AS spellings,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(count(DISTINCT header) AS BIGINT) AS layouts,
       CAST(min(pos) AS INTEGER) AS position_min, CAST(max(pos) AS INTEGER) AS position_max
FROM names GROUP BY 1
