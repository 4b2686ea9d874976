-- Rows of both bags kept when their keyed draw is below one half.
SELECT entry_id, side, word FROM word_bags
WHERE side IN ('a', 'b') AND CAST(('0x' || substr(md5('1234:' || entry_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.5
