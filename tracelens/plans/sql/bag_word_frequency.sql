-- Rows per (side, word), null words as their own group.
SELECT side, word, CAST(count(*) AS BIGINT) AS count FROM word_bags GROUP BY side, word
