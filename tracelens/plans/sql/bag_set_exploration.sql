-- Sizes of the set operations on bags a and b.
WITH a AS (SELECT word FROM word_bags WHERE side = 'a'),
     b AS (SELECT word FROM word_bags WHERE side = 'b')
SELECT (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT word FROM a)) AS distinct_a,
       (SELECT CAST(count(*) AS BIGINT) FROM a) + (SELECT CAST(count(*) AS BIGINT) FROM b) AS union_all,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT word FROM a INTERSECT SELECT word FROM b)) AS intersection,
       (SELECT CAST(count(*) AS BIGINT) FROM a WHERE NOT EXISTS
            (SELECT 1 FROM b WHERE b.word IS NOT DISTINCT FROM a.word)) AS subtract,
       (SELECT CAST(count(*) AS BIGINT) FROM a) * (SELECT CAST(count(*) AS BIGINT) FROM b) AS cross_pairs
