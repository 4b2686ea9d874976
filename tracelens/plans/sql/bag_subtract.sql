-- Rows of bag a whose word never occurs in bag b, copies kept.
SELECT a.entry_id, a.word FROM word_bags a
WHERE a.side = 'a'
  AND NOT EXISTS (SELECT 1 FROM word_bags b WHERE b.side = 'b' AND b.word IS NOT DISTINCT FROM a.word)
