-- Texts that arrived in several batches.
-- uses: rated_posts
SELECT text, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors,
    count(DISTINCT floor(epoch_us(received_at) / 10000000)::BIGINT) AS n_batches,
    min(ts) AS first_ts, max(ts) AS last_ts, ratings
FROM rated_posts GROUP BY text, ratings HAVING n_batches > 1
