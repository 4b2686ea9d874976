-- Every delivered file's header layout.
WITH per_file AS (
    SELECT file_name, regexp_replace(arg_min(line, (line_no, landed_at, line)), '\r$', '') AS header, CAST(count(DISTINCT landed_at) AS BIGINT) AS deliveries
    FROM trace_file_lines GROUP BY file_name
),
cols AS (
    SELECT file_name, header, deliveries,
           list_transform(string_split(header, ',')[2:], lambda x: trim(x)) AS columns
    FROM per_file
)
SELECT file_name, header, columns, CAST(len(columns) AS INTEGER) AS n_columns,
       CAST(count(*) OVER (PARTITION BY header) AS BIGINT) AS layout_files, deliveries
FROM cols
