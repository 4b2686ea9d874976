-- Distinct words found in both bags (null equal to null).
SELECT word FROM word_bags WHERE side = 'a' INTERSECT SELECT word FROM word_bags WHERE side = 'b'
