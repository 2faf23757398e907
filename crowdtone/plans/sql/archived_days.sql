-- The result archive per day, without its file counts.
-- uses: stream_sentiment
SELECT make_timestamp(batch_id * 10000000)::DATE AS day, count(*) AS n_results, count(DISTINCT batch_id) AS n_batches,
    count(*) FILTER (ratings > 0) AS positive,
    count(*) FILTER (ratings < 0) AS negative,
    count(*) FILTER (ratings = 0) AS neutral
FROM stream_sentiment GROUP BY ALL
