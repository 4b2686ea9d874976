-- Distinct words of bag a (null once).
SELECT DISTINCT word FROM word_bags WHERE side = 'a'
