-- Line count, first line, and counts of lines containing 'second' and 'first'.
SELECT CAST(count(*) AS BIGINT) AS line_count,
       arg_min(line, line_no) AS first_line,
       CAST(count(*) FILTER (WHERE contains(line, 'second')) AS BIGINT) AS second_count,
       CAST(count(*) FILTER (WHERE contains(line, 'first')) AS BIGINT) AS first_count,
       CAST(count(*) FILTER (WHERE contains(line, 'second')) + count(*) FILTER (WHERE contains(line, 'first')) AS BIGINT)
           AS union_count
FROM log_lines
