-- A row per rated post and lexicon.
-- uses: rated_posts
SELECT post_id, ts, ratings, unnest(['emotion', 'hashtag', 'phrase', 'affect']) AS lexicon,
    unnest([s1, s2, s3, s4]) AS total
FROM rated_posts
