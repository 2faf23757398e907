-- Posts and retweets per topic and class.
-- uses: rated_by_topic first_deliveries
WITH weighed AS (
    SELECT topic, sentiment,
        (SELECT count(*) FROM first_deliveries AS copy
            WHERE copy.retweet_of_id = post.post_id AND copy.post_id <> post.post_id) AS n
    FROM rated_by_topic AS post
)
SELECT topic, sentiment, count(*) AS n_posts, sum(n)::BIGINT AS n_retweets, max(n) AS max_retweets,
    sum(n + 1) / sum(sum(n + 1)) OVER (PARTITION BY topic) AS reach_share
FROM weighed GROUP BY topic, sentiment
