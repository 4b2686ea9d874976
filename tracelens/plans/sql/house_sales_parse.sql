-- Named string fields of every non-header line with at least 10 fields.
WITH lines AS (
    SELECT line_no, line, string_split(line, ',') AS f FROM house_sale_lines
    WHERE line <> (SELECT arg_min(line, line_no) FROM house_sale_lines)
)
SELECT line_no, f[1] AS street, f[2] AS city, f[3] AS zip, f[5] AS beds, f[6] AS baths, f[7] AS sqft,
       f[10] AS price
FROM lines WHERE len(f) >= 10
