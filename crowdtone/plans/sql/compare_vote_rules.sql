-- The gated vote against a true majority.
-- uses: rated_posts sentiment_classes
SELECT a.sentiment AS gated, b.sentiment AS majority,
    (SELECT count(*) FROM rated_posts
        WHERE ratings = a.side AND sign(sign(s1) + sign(s2) + sign(s3) + sign(s4)) = b.side) AS n_posts
FROM sentiment_classes AS a, sentiment_classes AS b
