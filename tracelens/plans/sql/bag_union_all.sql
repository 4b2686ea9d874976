-- Bags a and b concatenated.
SELECT entry_id, word FROM word_bags WHERE side = 'a'
UNION ALL SELECT entry_id, word FROM word_bags WHERE side = 'b'
