-- Each topic's minutes.
-- uses: rated_by_topic
WITH minutes AS (
    SELECT topic, time_bucket(INTERVAL 1 MINUTE, ts) AS minute_start,
        count(*) FILTER (ratings > 0) AS positive,
        count(*) FILTER (ratings < 0) AS negative,
        count(*) FILTER (ratings = 0) AS neutral
    FROM rated_by_topic GROUP BY ALL
)
SELECT *, sum(positive - negative) OVER recent / sum(positive + negative + neutral) OVER recent AS moving_mean,
    (sum(positive - negative) OVER (PARTITION BY topic ORDER BY minute_start))::BIGINT AS running_net
FROM minutes WINDOW recent AS (PARTITION BY topic ORDER BY minute_start RANGE INTERVAL 14 MINUTES PRECEDING)
