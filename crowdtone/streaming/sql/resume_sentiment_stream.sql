-- Posts and results per arrival batch.
-- uses: stream_sentiment count_per_batch
SELECT batch_id, n_posts, count(*) AS n_results,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral
FROM stream_sentiment JOIN count_per_batch USING (batch_id) GROUP BY ALL
