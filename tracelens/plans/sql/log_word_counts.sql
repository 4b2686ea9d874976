-- Occurrences of every non-empty token.
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM log_lines)
WHERE word <> '' GROUP BY word
