-- The result log by class.
-- uses: stream_sentiment sentiment_classes
SELECT sentiment, n_posts, (2000 * n_posts + sum(n_posts) OVER ()) // nullif(2 * sum(n_posts) OVER (), 0) / 10 AS pct
FROM (SELECT sentiment, count(ratings) AS n_posts FROM sentiment_classes LEFT JOIN stream_sentiment ON side = ratings
    GROUP BY ALL)
