-- The four lexicons.
SELECT unnest(['emotion', 'hashtag', 'phrase', 'affect']) AS lexicon
