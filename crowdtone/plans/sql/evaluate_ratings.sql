-- Each way of rating against the hand labels.
-- uses: gold_labels rated_posts sentiment_classes
WITH predictions AS (
    SELECT gold, unnest(['gated', 'majority', 'emotion', 'hashtag', 'phrase', 'affect']) AS method,
        unnest([ratings, sign(sign(s1) + sign(s2) + sign(s3) + sign(s4)), sign(s1), sign(s2), sign(s3),
            sign(s4)]) AS predicted
    FROM rated_posts JOIN gold_labels USING (post_id)
)
SELECT method, sentiment, count(*) FILTER (gold = sentiment) AS n_gold,
    count(*) FILTER (predicted = side) AS n_predicted,
    count(*) FILTER (gold = sentiment AND predicted = side) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS precision_score, n_correct / nullif(n_gold, 0) AS recall_score,
    2 * n_correct / nullif(n_gold + n_predicted, 0) AS f1_score
FROM (SELECT *, unnest(['gated', 'majority', 'emotion', 'hashtag', 'phrase', 'affect']) AS method
    FROM sentiment_classes)
LEFT JOIN predictions USING (method) GROUP BY method, sentiment
