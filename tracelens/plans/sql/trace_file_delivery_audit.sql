-- Per delivered file: lines, deliveries, exact repeats, first landing and delay.
WITH per_file AS (
    SELECT file_name, CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
           CAST(count(DISTINCT landed_at) AS BIGINT) AS deliveries, count(*) AS n_rows,
           min(landed_at) AS first_landed, min(captured_at) AS captured
    FROM trace_file_lines GROUP BY file_name
),
distinct_rows AS (
    SELECT file_name, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM trace_file_lines) GROUP BY file_name
)
SELECT file_name, lines, deliveries, CAST(n_rows - n_distinct AS BIGINT) AS repeated_rows, first_landed,
       (epoch_us(first_landed) - epoch_us(captured)) / 3600000000.0 AS delay_hours,
       (epoch_us(first_landed) - epoch_us(captured)) / 3600000000.0 > 24 AS late
FROM per_file JOIN distinct_rows USING (file_name)
