-- Delays per arrival hour.
WITH delays AS (
    SELECT post_id, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
        floor((epoch_us(received_at) - epoch_us(ts)) / 1000)::BIGINT AS delay,
        received_at = min(received_at) OVER (PARTITION BY post_id) AS is_first
    FROM posts
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY hour_start ORDER BY delay) AS reached,
        count(*) OVER (PARTITION BY hour_start) AS n FROM delays
)
SELECT hour_start, count(*) AS n_deliveries, count(DISTINCT post_id) FILTER (is_first) AS n_new_posts,
    count(*) FILTER (delay > 600000) AS n_late, count(*) FILTER (delay < 0) AS n_early,
    min(delay) FILTER (2 * reached >= n) AS median_ms, min(delay) FILTER (100 * reached >= 99 * n) AS p99_ms,
        max(delay) AS max_ms
FROM placed GROUP BY hour_start
