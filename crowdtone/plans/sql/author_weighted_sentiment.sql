-- Shares by post and by author.
-- uses: rated_by_topic sentiment_classes
WITH authors AS (
    SELECT topic, user_id, classes.sentiment, count(*) AS n, count(*) FILTER (ratings = side) AS hits
    FROM rated_by_topic, sentiment_classes AS classes GROUP BY ALL
)
SELECT topic, sentiment, count(*) AS n_authors, sum(hits) / sum(n) AS post_share, avg(hits / n) AS author_share
FROM authors GROUP BY ALL
