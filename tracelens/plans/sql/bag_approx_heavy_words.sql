-- Words holding at least 1% of their side's non-null rows, with exact counts.
WITH counts AS (SELECT side, word, count(*) AS n FROM word_bags WHERE word IS NOT NULL GROUP BY side, word),
     totals AS (SELECT side, count(*) AS total FROM word_bags WHERE word IS NOT NULL GROUP BY side)
SELECT c.side, c.word, CAST(c.n AS BIGINT) AS approx_count
FROM counts c JOIN totals t USING (side) WHERE c.n >= 0.01 * t.total
